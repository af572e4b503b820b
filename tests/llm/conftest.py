import os

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tests.llm.support import create_df
from tillworks.llm.bpe import Vocabulary
from tillworks.llm.queries import TABLES, VOCABULARY_FILE, load_vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir: str) -> Vocabulary:
    return load_vocabulary(tokenizer_dir)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(tokenizer_dir, VOCABULARY_FILE))


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table, schema in TABLES.items():
        create_df(spark, [], schema).write.parquet(f"{corpus_dir}/{table}.parquet")
    return str(corpus_dir)
