"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from masterlake.sources.datasets import table_path
from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing wh".split(),
    "de": "sch ein ung keit lich ver zu ge ü ö tz pf".split(),
    "ru": "ст но то на ен ов ни ра во ко ля жи".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !?",
    "ÄB cd ef \x1cg\x85h",
    "😀 \x00 𝔘ñí\n\n",
    "A b",
]


def generate_text(seed, num_words, language="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_texts_df(spark, texts):
    return create_df(spark, "doc_id long, text string", list(enumerate(texts)))


def read_table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))
