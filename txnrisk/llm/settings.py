"""Settings shared by the named queries and the corpus pipeline, for operator parameters that have no default."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from txnrisk.llm.url_filter import ALLOW, BLOCK, UrlRule

TOKENIZER_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 50
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def is_quality_model_holdout() -> Column:
    return _in_fold(1, folds=3)


def is_language_model_holdout() -> Column:
    return _in_fold(2, folds=7)


def _in_fold(fold: int, folds: int) -> Column:
    """Check fold membership by CRC32 of `doc_id`, which is stable as the corpus grows. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
