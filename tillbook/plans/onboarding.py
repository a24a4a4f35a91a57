"""The onboarding funnel: the phases that merchant applications reach and the time spent in each."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal
from tillbook.functions.periods import month_start
from tillbook.loading.sheets import trim_applications
from tillbook.operators.columns import derive_without_pushdown, project, summarise
from tillbook.operators.latest import get_latest_per_key
from tillbook.sources.delimited import decode_records, filter_valid_records
from tillbook.sources.inputs import Inputs
from tillbook.sources.sheets import ONBOARDING_PHASES, SHEETS, read_sheet_files

_COHORT_KEYS = ("cohort_month", "channel")


def compute_phase_durations(applications: DataFrame) -> DataFrame:
    """Return one row per application and phase reached, with cohort, chronological ``step`` and duration in ``seconds``.

    Uses each application's latest record. A phase lasts until the next begins, so the last has a null duration.
    """
    valid_applications = applications.filter("application_id IS NOT NULL")
    latest_records = get_latest_per_key(
        valid_applications, ["application_id"], ["received_at", "path", "line_no"]
    )
    phase_structs = ", ".join(
        f"struct({name} AS start, {index} AS layout, {literal(name)} AS activity)"
        for index, name in enumerate(ONBOARDING_PHASES)
    )
    with_sorted_phases = derive_without_pushdown(
        latest_records,
        reached=f"sort_array(filter(array({phase_structs}), phase -> phase.start IS NOT NULL))",
    )
    return project(
        with_sorted_phases.selectExpr(
            "channel", "reached", "posexplode(reached) AS (step, phase)"
        ),
        "channel",
        "step",
        cohort_month=month_start("reached[0].start"),
        activity="phase.activity",
        seconds="bigint(get(reached, step + 1).start - phase.start)",
    )


def build_funnel(durations: DataFrame) -> DataFrame:
    """Aggregate ``compute_phase_durations`` output by cohort and phase. Percentiles are exact and not interpolated."""
    phase_stats = summarise(
        durations,
        [*_COHORT_KEYS, "activity"],
        began_here="count_if(step = 0)",
        reached_count="count(*)",
        moved_on_count="count(seconds)",
        median_seconds="bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds))",
        p90_seconds="bigint(percentile_disc(0.9) WITHIN GROUP (ORDER BY seconds))",
    )
    cohort_size_expr = (
        f"sum(began_here) OVER (PARTITION BY {', '.join(_COHORT_KEYS)}) AS cohort_size"
    )
    return phase_stats.selectExpr(
        *(
            cohort_size_expr if name == "began_here" else name
            for name in phase_stats.columns
        )
    )


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report application counts and durations for each onboarding phase, by cohort month and channel."""
    files = read_sheet_files(Inputs(spark, data_dir), "onboarding")
    applications = trim_applications(
        filter_valid_records(
            decode_records(files, SHEETS["onboarding"], "path", "received_at")
        )
    )
    return build_funnel(compute_phase_durations(applications))
