"""Numbered, atomically committed versions of a folder's contents.

A version is written under a hidden name and renamed on completion. As with Spark's streaming checkpoints, this
requires a file system with atomic renames and a single writer at a time.
"""

import re
from typing import NamedTuple

from masterlake.storage.paths import OwnedFolder, SharedPath

_VERSION_PATTERN = re.compile(r"v(\d+)-(.*)")


class Version(NamedTuple):
    number: int
    label: str
    path: SharedPath


def validate_label(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
        raise ValueError(
            f"the label {label!r} names a folder, so it needs letters, digits, '_' and '-' only"
        )
    return label


def list_versions(folder: SharedPath, pattern: str = "v*") -> list[Version]:
    """Return the committed versions, oldest first."""
    matches = filter(None, map(_VERSION_PATTERN.fullmatch, folder.children(pattern)))
    return sorted(
        Version(int(match[1]), match[2], folder / match[0]) for match in matches
    )


def get_latest_version(folder: SharedPath) -> Version | None:
    return max(list_versions(folder), default=None)


def find_version(folder: SharedPath, label: str) -> Version | None:
    suffix_matches = list_versions(folder, f"v*-{validate_label(label)}")
    return next((version for version in suffix_matches if version.label == label), None)


def create_draft(folder: SharedPath) -> OwnedFolder:
    return OwnedFolder(folder, ".draft")


def commit(folder: SharedPath, draft: OwnedFolder, label: str) -> Version:
    """Commit the draft as the folder's latest version."""
    latest = get_latest_version(folder)
    number = latest.number + 1 if latest else 1
    draft.rename(folder / f"v{number:06d}-{label}")
    return Version(number, label, draft.path)
