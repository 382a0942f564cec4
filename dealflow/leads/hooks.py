"""Template-based outreach hooks, used as a fallback for model-generated hooks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.joins import skew_aware_join
from dealflow.operators.numbering import number_rows
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import read_tables

# Maps each template placeholder to the account column that supplies its value.
PLACEHOLDERS = {
    "{company}": "company_name",
    "{industry}": "industry",
    "{emp}": "employee_count",
}


def render_outreach_hooks(accounts: DataFrame, templates: DataFrame) -> DataFrame:
    """Render one hook per account, assigning templates round-robin by ``lead_id``.

    Hooks are null if there are no templates.
    """
    numbered_templates = number_rows(templates, "template_id", "slot", start=0)
    patterns = materialize(
        numbered_templates.select(
            "slot", "template_id", _to_format_string("template_text").alias("pattern")
        )
    )
    accounts_with_slot = accounts.withColumn(
        "slot", F.pmod("lead_id", F.lit(max(templates.count(), 1)))
    )
    # Substitute all values in a single pass so that a placeholder inside a company name is never expanded.
    hook = F.printf(
        "pattern", *(F.col(name).cast("string") for name in PLACEHOLDERS.values())
    )
    joined = skew_aware_join(
        accounts_with_slot, patterns, "slot", spread_by="lead_id", how="left"
    )
    return joined.select("lead_id", "template_id", hook.alias("hook"))


def _to_format_string(template_col: str) -> Column:
    pattern = F.replace(template_col, F.lit("%"), F.lit("%%"))
    for position, placeholder in enumerate(PLACEHOLDERS, 1):
        pattern = F.replace(pattern, F.lit(placeholder), F.lit(f"%{position}$s"))
    return pattern


def query_render_outreach_hooks(spark: SparkSession, folder: str) -> DataFrame:
    """Render an outreach hook for each account from one of the supplied templates."""
    return render_outreach_hooks(
        *read_tables(spark, folder, "accounts", "hook_templates")
    )
