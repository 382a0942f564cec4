"""Parse the scoring model's free-text responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.brackets import lead_route
from dealflow.functions.columns import evaluate_once
from dealflow.functions.parsing import is_full_match
from dealflow.operators.json_objects import (
    member_number,
    member_string,
    with_json_object,
)
from dealflow.quality.rules import RANGES
from dealflow.sources.schemas import SCORE
from dealflow.sources.tables import read_table

# All Unicode whitespace characters; U+3000 is the highest such code point.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def response_text() -> Column:
    """Extract the text of a saved response's first content block. Later blocks are ignored."""
    return F.get("content", 0)["text"]


def parse_response_text(df: DataFrame) -> DataFrame:
    """Add ``status``, ``icp_score``, ``bdr_snippet`` and ``lead_routing``, parsed from ``response_text``.

    Models wrap JSON in code fences despite being told not to, so fences are stripped. Nothing else is
    repaired. The status is ``no_text``, ``bad_json``, ``no_score``, ``score_range`` or ``ok``, and the
    other three columns are null unless it is ``ok``. Routing uses the score as rounded for storage,
    so it always matches the account's score band in reports.
    """
    without_fences = F.replace(
        F.replace("response_text", F.lit("```json")), F.lit("```")
    )
    cleaned_df = df.withColumn(
        "_bare",
        evaluate_once(
            F.coalesce(F.btrim(without_fences, F.lit(_WHITE_SPACE)), F.lit(""))
        ),
    )
    parsed_df = (
        with_json_object(cleaned_df, "_bare", "_object", ("icp_score", "bdr_snippet"))
        .withColumn(
            "_score", evaluate_once(_extract_numeric_text(F.col("_object.icp_score")))
        )
        .withColumn(
            "_answer",
            evaluate_once(
                _build_score_result(F.col("_bare"), F.col("_object"), F.col("_score"))
            ),
        )
    )
    is_valid = F.col("_answer.status") == "ok"
    value_cols = [
        F.when(is_valid, F.col(f"_answer.{name}")).alias(name)
        for name in ("icp_score", "bdr_snippet")
    ]
    return parsed_df.select(*df.columns, "_answer.status", *value_cols).withColumn(
        "lead_routing", lead_route()
    )


def parse_score_responses(responses: DataFrame) -> DataFrame:
    """Replace the content of saved responses with the columns added by :func:`parse_response_text`."""
    return parse_response_text(
        responses.withColumn("response_text", response_text())
    ).drop("content", "response_text")


def _extract_numeric_text(member: Column) -> Column:
    """Return the text of a JSON number or of a string containing a plain decimal, or null otherwise."""
    string_value = member_string(member)
    return F.coalesce(
        member_number(member),
        F.when(is_full_match(string_value, r"-?[0-9]+(\.[0-9]+)?"), string_value),
    )


def _build_score_result(text: Column, parsed_json: Column, raw_score: Column) -> Column:
    """Build a struct of status, score and snippet from the cleaned text, its parsed JSON and the raw score string."""
    # Treat tiny values as zero: rounding a number such as 1e-999999999 exactly would need about a billion digits.
    score = (
        F.when(F.abs(raw_score.try_cast("double")) < 0.001, "0")
        .otherwise(raw_score)
        .try_cast(SCORE.simpleString())
    )
    status = (
        F.when(text == "", "no_text")
        .when(parsed_json.isNull(), "bad_json")
        .when(raw_score.isNull(), "no_score")
        .when(score.between(*RANGES["icp_score"]), "ok")
        .otherwise("score_range")
    )
    snippet = member_string(parsed_json["bdr_snippet"])
    return F.struct(
        status.alias("status"), score.alias("icp_score"), snippet.alias("bdr_snippet")
    )


def query_parse_score_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score, outreach snippet and route for each model response, flagging invalid responses."""
    return parse_score_responses(read_table(spark, folder, "score_responses")).drop(
        "model_name", "responded_at"
    )
