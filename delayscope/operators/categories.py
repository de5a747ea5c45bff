"""Category codes: labels numbered by falling frequency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def index_categories(
    df: DataFrame, columns: Sequence[str], suffix: str = "_idx", keep_metadata: bool = False
) -> tuple[DataFrame, StringIndexerModel]:
    """Code each column as 0.0, 1.0, ... by falling row count, ties by label.

    One multi-column fit counts every column in a single pass; only the label
    arrays, one entry per distinct label, reach the driver.  Rows with a NULL
    label are dropped.  Spark attaches nominal metadata to the codes; it is
    removed unless ``keep_metadata``, so a model sees them as plain numbers, as
    codes read back from a CSV hand-off are.
    """
    outputs = [f"{c}{suffix}" for c in columns]
    indexer = StringIndexer(
        inputCols=list(columns),
        outputCols=outputs,
        handleInvalid="skip",
        stringOrderType="frequencyDesc",
    )
    model = indexer.fit(df)
    coded = model.transform(df)
    if not keep_metadata:
        coded = coded.withColumns({o: F.col(o).alias(o, metadata={}) for o in outputs})
    return coded, model


def category_mapping(coded: DataFrame, columns: Sequence[str], suffix: str = "_idx") -> DataFrame:
    """Each label with its code and row count, read off a coded table.

    The mapping is an aggregate of the coded rows, so it always agrees with the
    codes the table carries.
    """
    parts = [
        coded.groupBy(F.col(c).alias("label"))
        .agg(F.max(f"{c}{suffix}").alias("code"), F.count(F.lit(1)).alias("rows"))
        .select(F.lit(c).alias("column_name"), "label", "code", "rows")
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
