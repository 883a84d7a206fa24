"""Running a per-text function over one column of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts handed to a function at once: Arrow batches hold thousands of rows,
#: and what a function makes of them all should not be in memory together.
TEXTS_AT_ONCE = 256

#: Rows in an Arrow batch. Spark's usual 10,000 are too many if texts are long.
BATCH_ROWS = 1000

_RESULT = "__text_result"


def limit_batches(spark: SparkSession) -> None:
    """Make the session send rows to Python functions in batches of at most ``BATCH_ROWS``."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key, "10000")) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def text_function(returns: str, make: Callable[[], Callable[[list], pa.Array]]) -> Callable[..., Column]:
    """A column function that works on texts in small batches.

    ``make`` runs once per task and returns the function proper, which takes a
    list of UTF-8 ``bytes`` (None for NULL) and gives an Arrow array of type
    ``returns``. It counts as nondeterministic so that Spark runs it once per
    row even where a filter and a projection both use the result.
    """
    limit_batches(SparkSession.active())

    @F.arrow_udf(returns)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            parts = [work(batch.slice(at, TEXTS_AT_ONCE).cast(pa.binary()).to_pylist())
                     for at in range(0, max(1, len(batch)), TEXTS_AT_ONCE)]
            yield pa.concat_arrays(parts) if len(parts) > 1 else parts[0]

    return run.asNondeterministic()


def with_fields(df: DataFrame, result: Column, fields: list[str]) -> DataFrame:
    """``df`` plus the fields of a struct column; columns of the same names are replaced."""
    return (df.withColumn(_RESULT, result)
            .withColumns({name: F.col(f"{_RESULT}.{name}") for name in fields})
            .drop(_RESULT))


def struct_array(**columns: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def hash_part(key: Column, parts: int) -> Column:
    """A reproducible part, 0 to ``parts`` - 1, of a row: the CRC-32 of its key's text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts


def drawn(number: Column, share: Column | float) -> Column:
    """Whether a row whose key hashes to the 64-bit ``number`` is among a ``share`` of all keys, however small."""
    return number / F.lit(2.0 ** 64) + 0.5 < share
