"""Bounded, repeatable samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(labelled: DataFrame, label_col: str, id_col: str, rows_per_label: int) -> tuple[DataFrame, dict]:
    """About `rows_per_label` rows of each label, picked by a hash of the id, and all labels' counts.

    Labels must be few: their counts are held by the driver. Rows with a null label are left out.
    """
    counts = {r[0]: r[1] for r in labelled.filter(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()}
    if not counts:
        return labelled.limit(0), {}
    share = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, min(1.0, rows_per_label / n))))
    draw = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 30)) / float(1 << 30)
    return labelled.filter(draw < share[F.col(label_col)]), counts
