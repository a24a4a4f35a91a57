"""Size-limited stratified sampling of labelled texts for classifier training."""

from collections.abc import Hashable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import encode_utf8

MAX_LABELS = 256


class Stratum(NamedTuple):
    """The sampled texts for one label, and that label's row count before sampling."""

    texts: list[bytes]
    population: int


def stratified_sample(
    labelled: DataFrame, max_rows: int, max_bytes: int, docs: DataFrame | None = None
) -> dict[Hashable, Stratum]:
    """Sample untruncated texts by label, splitting the ``max_rows`` and ``max_bytes`` limits equally across labels.

    ``labelled`` has doc_id, label and, unless the texts are looked up in ``docs``, text. Sampling is hash-based
    and deterministic. Null labels and empty texts are excluded, and sampled rows are deduplicated.
    """
    labelled = labelled.filter(F.col("label").isNotNull())
    label_counts = dict(labelled.groupBy("label").count().head(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    if not label_counts:
        return {}
    rows_per_label = max_rows // len(label_counts)
    bytes_per_label = max_bytes // len(label_counts)

    # Downsample to about twice each label's quota so the window partitions below stay small for any corpus size.
    fractions = F.map_from_arrays(
        F.lit(list(label_counts)),
        F.lit([2 * rows_per_label / count for count in label_counts.values()]),
    )
    sample_key = F.pmod(F.xxhash64(*labelled.columns), 2**53) / 2**53
    sample = (
        labelled.withColumn("draw", sample_key)
        .filter(F.col("draw") < fractions[F.col("label")])
        .distinct()
    )
    label_window = Window.partitionBy("label").orderBy("draw")
    if docs is not None:
        sampled_labels = sample.withColumn(
            "rank", F.row_number().over(label_window)
        ).filter(F.col("rank") <= rows_per_label)
        sample = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .distinct()
        )

    tiebreak_window = label_window.orderBy("draw", "text")
    ranked = sample.filter(
        F.octet_length("text").between(1, bytes_per_label)
    ).withColumns(
        {
            "rank": F.row_number().over(tiebreak_window),
            "bytes": F.sum(F.octet_length("text")).over(tiebreak_window),
        }
    )
    bounded = ranked.filter(
        (F.col("rank") <= rows_per_label) & (F.col("bytes") <= bytes_per_label)
    )
    strata: dict[Hashable, Stratum] = {}
    for label, _, text in sorted(
        bounded.select("label", "rank", encode_utf8("text")).collect()
    ):
        strata.setdefault(label, Stratum([], label_counts[label])).texts.append(
            bytes(text)
        )
    return strata
