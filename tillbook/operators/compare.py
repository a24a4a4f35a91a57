"""Row-by-row comparison of two versions of a table."""

from pyspark.sql import DataFrame

from tillbook.operators.columns import derive, union_by_name, summarise


def diff_rows(legacy_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows found in only one version, with ``side`` set to 'legacy' or 'new'.

    The comparison is null-safe. It scans each version once and needs a single shuffle, whereas
    EXCEPT in both directions would compute each version twice.
    """
    combined_df = union_by_name(
        [derive(legacy_df, _is_new="false"), derive(new_df, _is_new="true")]
    )
    flagged_df = summarise(
        combined_df,
        new_df.columns,
        _in_new="bool_or(_is_new)",
        _in_legacy="bool_or(NOT _is_new)",
    )
    diff_df = flagged_df.filter("_in_new != _in_legacy").selectExpr(
        "IF(_in_new, 'new', 'legacy') AS side", "*"
    )
    return diff_df.drop("_in_new", "_in_legacy")
