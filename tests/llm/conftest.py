from pathlib import Path

import pytest

from masterlake.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def large_dir(usual_dir):
    return str(Path(usual_dir).with_name("sf0.1"))
