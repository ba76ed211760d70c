"""Parse and validate match documents in the JVM.

Most documents are parsed once with the declared schema. That parser is too permissive to validate the rest: it cannot
distinguish malformed JSON from an invalid field, and it coerces any value to a string. Documents with parse errors, or
with a name that looks like a non-string JSON value, get a second, strict check of their syntax and original types.
"""

from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    inline,
    json_array_length,
    lit,
    schema_of_variant,
    size,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    MapType,
    StructType,
    VariantType,
)

from scorebox.functions.measures import build_struct
from scorebox.functions.rules import holds, derive_season
from scorebox.schemas import TEXT, struct

VALID = "valid"
UNREADABLE = "unreadable"
BAD_INFO = "bad_info"
BAD_INNINGS = "bad_innings"
REPEATED_OVER = "repeated_over"
# An otherwise valid document with a number that overflows the stored column type. Quarantined on load.
OUT_OF_RANGE = "out_of_range"

_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_OTHER_JSON_VALUE = r"\A([-\d{\[]|true\z|false\z)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INT = IntegerType()
_SMALLINT_RANGE = (-(2**15), 2**15 - 1)


def document_schema(
    required_string_type: DataType = TEXT, wicket: DataType | None = None
) -> StructType:
    """Build the read schema for a match document. Fields outside the schema are ignored."""
    delivery = struct(
        batter=required_string_type,
        bowler=required_string_type,
        runs=struct(batter=_INT, total=_INT),
        extras=MapType(TEXT, TEXT),
        wickets=ArrayType(wicket or struct(kind=required_string_type)),
    )
    over = struct(over=_INT, deliveries=ArrayType(delivery))
    return struct(
        info=struct(
            dates=ArrayType(TEXT),
            teams=ArrayType(required_string_type),
            venue=TEXT,
            city=TEXT,
            toss=struct(winner=TEXT, decision=TEXT),
            outcome=struct(winner=TEXT),
            registry=struct(people=MapType(TEXT, TEXT)),
        ),
        innings=ArrayType(
            struct(
                team=required_string_type,
                super_over=BooleanType(),
                overs=ArrayType(over),
            )
        ),
    )


def parse_documents(df: DataFrame, text_column: str) -> DataFrame:
    """Parse the match documents in `text_column`, adding `verdict`, `season`, `info` and `innings`.

    The raw text is retained only where the verdict is not 'valid', for quarantine. `innings` excludes super overs,
    but each entry's `number` is its position among all innings in the document.
    """
    parsed_df = df
    for step in _build_parsing_steps(df.sparkSession.sparkContext, text_column):
        parsed_df = parsed_df.withColumns(step)
    # The generator blocks predicate pushdown. A pushed-down filter on the verdict would repeat the parse many times.
    result = inline(
        array(F.struct(text_column, "verdict", "season", "info", "innings"))
    )
    return parsed_df.select(
        *(name for name in df.columns if name != text_column), result
    )


def document_verdict() -> Column:
    """Return the `verdict` column, treating out-of-range documents as valid."""
    return (
        when(col("verdict") == OUT_OF_RANGE, VALID)
        .otherwise(col("verdict"))
        .alias("verdict")
    )


def filter_valid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the documents that passed validation."""
    return parsed_df.filter(col("verdict") == VALID)


def filter_rejected_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the documents that failed validation, with their original columns and verdict."""
    return parsed_df.filter(col("verdict") != VALID).drop("season", "info", "innings")


def all_deliveries(innings: Column) -> Column:
    """Flatten an innings array into an array of deliveries, or null if any nested array is missing."""
    return flatten(flatten(innings["overs"])["deliveries"])


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(content.cast("string"))


@cache
def _build_parsing_steps(
    _context: SparkContext, text_column: str
) -> tuple[dict[str, Column], ...]:
    """Build the `withColumns` steps, each depending on earlier ones. Cached because they are slow to construct."""
    text = col(text_column)
    info = col("info")
    innings = col("innings")
    parse_result, variant_doc, strings, numbers = map(
        col, ("_reading", "_written", "_texts", "_numbers")
    )
    document = get(parse_result["documents"], 0)
    teams = array(info["team1"], info["team2"])
    parse_succeeded = holds(
        parse_result["error"].isNull()
        & parse_result["ended"]
        & (size(parse_result["documents"]) == 1)
    )
    names = concat(teams, coalesce(strings, array()))
    needs_strict_check = ~col("_went_smoothly") | exists(
        names, lambda name: name.rlike(_OTHER_JSON_VALUE)
    )
    has_mistyped_team = col("_is_doubtful") & ~_all_strings(_extract_teams(variant_doc))
    has_mistyped_innings = col("_is_doubtful") & _has_mistyped_innings(
        text, variant_doc
    )
    verdict = (
        when(~col("_was_read") & ~_is_single_json_object(text), UNREADABLE)
        .when(
            info["match_date"].isNull() | ~_all_non_null(teams) | has_mistyped_team,
            BAD_INFO,
        )
        .when(
            ~_has_required_values(strings, numbers) | has_mistyped_innings, BAD_INNINGS
        )
        .when(exists(innings, _has_duplicate_overs), REPEATED_OVER)
        .when(~_fits_smallint(innings, numbers), OUT_OF_RANGE)
        .otherwise(VALID)
    )
    return (
        {"_reading": _read(text, documents=ArrayType(document_schema()))},
        {
            "info": _extract_match_info(document["info"]),
            "innings": _extract_regular_innings(document),
        },
        {
            "_went_smoothly": parse_succeeded,
            "_was_read": parse_succeeded & document.isNotNull(),
        },
        # Higher-order functions are interpreted, so validate a match's few distinct values instead of every delivery.
        {
            "_texts": array_distinct(_extract_required_strings(innings)),
            "_numbers": array_distinct(_numbers(innings)),
        },
        {"_is_doubtful": needs_strict_check},
        # Use VARIANT for type checks only: Spark decodes its strings with the JVM's default charset.
        {
            "_written": when(
                col("_is_doubtful"), from_json(text, document_schema(VariantType()))
            )
        },
        {"verdict": verdict, "season": derive_season(info["match_date"])},
        {text_column: when(col("verdict") != VALID, text)},
    )


def _read(text: Column, **fields: DataType) -> Column:
    """Parse the text inside a JSON envelope, since `from_json` ignores trailing content after the first value."""
    wrapped_json = concat(lit('{"documents":['), text, lit('],"ended":true}'))
    schema = struct(**fields, ended=BooleanType(), error=TEXT)
    return from_json(
        wrapped_json,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )


def _is_single_json_object(text: Column) -> Column:
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    return holds(text.rlike(r"\A\s*\{") & is_single_value & _read(text)["ended"])


def _extract_match_info(info: Column) -> Column:
    first_date = get(info["dates"], 0)
    return build_struct(
        match_date=when(first_date.rlike(_ISO_DATE), first_date.try_cast("date")),
        venue=info["venue"],
        city=info["city"],
        team1=get(info["teams"], 0),
        team2=get(info["teams"], 1),
        toss_winner=info["toss"]["winner"],
        toss_decision=info["toss"]["decision"],
        winner=info["outcome"]["winner"],
        people=info["registry"]["people"],
    )


def _extract_regular_innings(document: Column) -> Column:
    def number_regular_innings(innings: Column, index: Column) -> Column:
        numbered_innings = build_struct(
            number=index + 1, team=innings["team"], overs=innings["overs"]
        )
        return when(~holds(innings["super_over"]), numbered_innings)

    return coalesce(
        array_compact(transform(document["innings"], number_regular_innings)), array()
    )


def _extract_teams(document: Column) -> Column:
    return array(*(get(document["info"]["teams"], index) for index in (0, 1)))


def _extract_required_strings(innings: Column) -> Column:
    """Collect the batting teams and the batter, bowler and dismissal kinds of every delivery."""
    deliveries = all_deliveries(innings)
    non_empty_innings = F.filter(
        innings, lambda entry: size(flatten(entry["overs"]["deliveries"])) > 0
    )
    return concat(
        non_empty_innings["team"],
        deliveries["batter"],
        deliveries["bowler"],
        _extract_wickets(innings)["kind"],
    )


def _extract_wickets(innings: Column) -> Column:
    return flatten(array_compact(all_deliveries(innings)["wickets"]))


def _all_non_null(values: Column) -> Column:
    return holds(forall(values, lambda value: value.isNotNull()))


def _numbers(innings: Column) -> Column:
    overs = flatten(innings["overs"])
    runs = all_deliveries(innings)["runs"]
    return concat(innings["number"], overs["over"], runs["batter"], runs["total"])


def _has_required_values(strings: Column, numbers: Column) -> Column:
    return _all_non_null(strings) & _all_non_null(numbers)


def _fits_smallint(innings: Column, numbers: Column) -> Column:
    deliveries_per_over = transform(
        flatten(innings["overs"])["deliveries"], lambda deliveries: size(deliveries)
    )
    return forall(
        concat(numbers, deliveries_per_over),
        lambda number: number.between(*_SMALLINT_RANGE),
    )


def _has_duplicate_overs(innings: Column) -> Column:
    over_numbers = innings["overs"]["over"]
    return size(array_distinct(over_numbers)) < size(over_numbers)


def _all_strings(values: Column) -> Column:
    return holds(forall(values, lambda value: schema_of_variant(value) == "STRING"))


def _has_mistyped_innings(text: Column, variant_doc: Column) -> Column:
    # An array with a non-object element parses as null, like a missing array. Reparse as strings to tell them apart.
    regular_innings = _extract_regular_innings(variant_doc)
    innings_with_raw_wickets = _extract_regular_innings(
        from_json(text, document_schema(wicket=TEXT))
    )
    has_malformed_innings = (
        variant_doc["innings"].isNull()
        & from_json(text, struct(innings=TEXT))["innings"].isNotNull()
    )
    has_malformed_wickets = size(_extract_wickets(regular_innings)) != size(
        _extract_wickets(innings_with_raw_wickets)
    )
    return (
        ~_all_strings(_extract_required_strings(regular_innings))
        | has_malformed_innings
        | has_malformed_wickets
    )
