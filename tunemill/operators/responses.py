"""Classify landed responses to determine which can be loaded, which should be retried, and why."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tunemill.functions import strict_json
from tunemill.operators.ordering import range_partition_id
from tunemill.operators.skew import ensure_parallelism
from tunemill.sources import schemas

# Returned by the site when a user's listening history is private ("no permission to access").
ACCESS_DENIED_TEXT = "无权限访问"

# Maps each classification reason to the action taken on the response.
ROUTES = {
    "not_found": "drop",
    "denied": "denied",
    "http_error": "retry",
    "empty": "reject",
    "bad_json": "reject",
    "not_object": "retry",
    "missing_code": "retry",
    "wrong_code": "reject",
    "missing_array": "retry",
    "bad_element": "retry",
    "missing_total": "retry",
    "ok": "parse",
}


@dataclass(frozen=True)
class ResponseSpec:
    """Parsing configuration for the responses to one kind of request.

    ``further_arrays`` are parsed like ``array``, into columns of the same name, but never affect classification.
    """

    name: str
    key: str
    array: str
    element: StructType
    paged: bool = False
    can_be_refused: bool = False
    skips_bad_elements: bool = False
    further_arrays: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """Name of the landing table for these responses."""
        return f"{self.name}_responses"

    @property
    def body_schema(self) -> StructType:
        """Schema of a fully valid response body."""
        fields = dict.fromkeys(
            ["code", "total"] if self.paged else ["code"], LongType()
        )
        fields |= dict.fromkeys(
            [self.array, *self.further_arrays], ArrayType(self.element)
        )
        return StructType(
            [
                StructField(name, data_type, nullable=False)
                for name, data_type in fields.items()
            ]
        )


COMMENTS = ResponseSpec(
    "comment", "song_id", "comments", schemas.COMMENT_SCHEMA, paged=True
)
RANKS = ResponseSpec(
    "rank",
    "user_id",
    "allData",
    schemas.RANKED_SONG_SCHEMA,
    can_be_refused=True,
    skips_bad_elements=True,
)
RANKS_WITH_WEEK = replace(RANKS, further_arrays=("weekData",))
PLAY_LISTS = ResponseSpec(
    "playlist", "user_id", "playlist", schemas.PLAY_LIST_SCHEMA, can_be_refused=True
)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses on ``arrival_seq``; rows that share a value are identical."""
    return responses.dropDuplicates(["arrival_seq"])


def arrival_partition_id(responses: DataFrame, n_ranges: int) -> Column:
    """Return each response's partition id among ``n_ranges`` contiguous, roughly equal-sized ``arrival_seq`` ranges."""
    return range_partition_id(responses, "arrival_seq", n_ranges)


def transport_failure_reason(kind: ResponseSpec) -> Column:
    """Return the failure reason for an HTTP error or access denial, or null if the body should be parsed."""
    is_denied = (
        F.col("body").contains(ACCESS_DENIED_TEXT)
        if kind.can_be_refused
        else F.lit(False)
    )
    return (
        F.when(F.col("status") == 404, "not_found")
        .when(is_denied, "denied")
        .when(~F.col("status").eqNullSafe(200), "http_error")
    )


def classify_responses(responses: DataFrame, kind: ResponseSpec) -> DataFrame:
    """Parse and classify each response without a shuffle.

    Adds ``reason`` and ``route``, the body's ``total``, ``elements`` (the typed array, with null for each
    invalid element) and ``problems`` (their validation errors). Most bodies match the schema and need only one
    fast parse; the rest are parsed into the variant column ``document`` and validated value by value.
    """
    steps, output_cols = _classification_expressions(
        responses.sparkSession.sparkContext, kind
    )
    return strict_json.with_columns_evaluated_once(responses, steps).select(
        *responses.columns, "reason", "document", *output_cols
    )


@lru_cache(maxsize=16)
def _classification_expressions(
    context: SparkContext, kind: ResponseSpec
) -> tuple[dict[str, Column], list[Column]]:
    """Build the intermediate and output column expressions for classification.

    Cached per ``context`` and ``kind``, since building them takes longer than processing a small micro-batch.
    """
    body = F.when(F.col("failure").isNull(), F.col("body"))
    document = F.col("document")
    total = strict_json.variant_to_integer(
        strict_json.get_variant_field(document, "total")
    )

    def get_errors(key: str) -> Column:
        return strict_json.get_element_errors(
            strict_json.get_variant_field(document, key), kind.element
        )

    def parse_elements(key: str, errors: Column) -> Column:
        return F.coalesce(
            f"flawless.{key}",
            strict_json.parse_valid_elements(body, key, kind.element, errors),
        )

    steps = {
        "failure": transport_failure_reason(kind),
        **strict_json.strict_parse_steps(body, kind.body_schema),
        **strict_json.variant_parse_steps(F.when(F.col("flawless").isNull(), body)),
        "problems": get_errors(kind.array),
        "reason": _classification_reason(kind, total),
    }
    output_cols = {
        "route": F.map_from_arrays(F.lit(list(ROUTES)), F.lit(list(ROUTES.values())))[
            F.col("reason")
        ],
        "total": (
            F.coalesce("flawless.total", total)
            if kind.paged
            else F.lit(None).cast("bigint")
        ),
        "elements": parse_elements(kind.array, F.col("problems")),
        "problems": F.coalesce(
            "problems",
            F.array_repeat(F.lit(None), F.array_size(f"flawless.{kind.array}")),
        ),
        **{key: parse_elements(key, get_errors(key)) for key in kind.further_arrays},
    }
    return steps, [column.alias(name) for name, column in output_cols.items()]


def _classification_reason(kind: ResponseSpec, total: Column) -> Column:
    document = F.col("document")
    code = strict_json.get_variant_field(document, "code")
    reason = (
        F.when(
            F.col("flawless").isNotNull(),
            F.when(F.col("flawless.code") == 200, "ok").otherwise("wrong_code"),
        )
        .when(F.col("failure").isNotNull(), F.col("failure"))
        .when(F.coalesce("body", F.lit("")) == "", "empty")
        .when(document.isNull(), "bad_json")
        .when(~strict_json.is_object(document), "not_object")
        .when(code.isNull(), "missing_code")
        .when(~strict_json.equals_number(code, 200), "wrong_code")
        .when(F.col("problems").isNull(), "missing_array")
    )
    if not kind.skips_bad_elements:
        reason = reason.when(F.array_min("problems").isNotNull(), "bad_element")
    if kind.paged:
        reason = reason.when(total.isNull(), "missing_total")
    return reason.otherwise("ok")


def usable(
    responses: DataFrame, kind: ResponseSpec, repeats: bool = False
) -> DataFrame:
    """Classify responses and return those that can be loaded.

    Callers whose result is unaffected by duplicate deliveries can pass ``repeats=True`` to skip
    deduplication, which avoids shuffling the bodies.
    """
    successful = responses.filter(F.col("status") == 200)
    return classify_responses(
        (
            ensure_parallelism(successful)
            if repeats
            else deduplicate_responses(successful)
        ),
        kind,
    ).filter(F.col("reason") == "ok")


def build_request_log(
    classified: DataFrame, kind: ResponseSpec, *extra_cols: str
) -> DataFrame:
    """Return each request and its outcome, in a schema shared by all response kinds."""
    return classified.select(
        F.lit(kind.name).alias("source"),
        "arrival_seq",
        F.col(kind.key).alias("key_id"),
        (F.col("page") if kind.paged else F.lit(1)).alias("page"),
        "reason",
        "route",
        F.when(F.col("reason") == "ok", F.col("total")).alias("total"),
        *extra_cols,
    )


def find_invalid_elements(responses: DataFrame, kind: ResponseSpec) -> DataFrame:
    """Return each invalid element of an otherwise well-formed response, with its validation error and raw JSON."""
    classified = classify_responses(
        ensure_parallelism(responses.filter(F.col("status") == 200)), kind
    )
    affected = classified.filter(
        F.col("reason").isin("ok", "bad_element") & F.array_min("problems").isNotNull()
    )
    entries = strict_json.entries(F.col("document"), F.col("body"), kind.array)
    errors_with_json = F.arrays_zip(
        F.col("problems").alias("problem"), entries["json"].alias("json")
    )
    return (
        affected.select(
            "arrival_seq", F.posexplode(errors_with_json).alias("position", "element")
        )
        .filter(F.col("element.problem").isNotNull())
        .select(
            F.lit(kind.name).alias("source"),
            "arrival_seq",
            "position",
            F.lit("skipped" if kind.skips_bad_elements else "fails_response").alias(
                "effect"
            ),
            "element.problem",
            "element.json",
        )
        .dropDuplicates(["arrival_seq", "position"])
    )
