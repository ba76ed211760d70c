"""Finding and redacting secrets, including credentials that come in several parts. Built-in functions only.

A credential has up to three parts: an identifier, a secret and an endpoint. Some patterns are telling by themselves
and always reported. Others are weak: a user name, a host or forty random characters mean little alone. A weak candidate
is reported only if a complementary part stands in the same scope, which is a paragraph or a section of a configuration
file: a telling one anywhere in it, or a weak one nearby, as an interval join finds. A secret is complemented by an
identifier or an endpoint, and those by a secret.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from scorebox.llm.tables import join_findings, document_key, write_down

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class SecretPattern(NamedTuple):
    """A kind of candidate: the leftmost non-overlapping matches of a Java pattern.

    The candidate is the pattern's `group`, which must end where the match ends. One below `min_length` is dropped.
    """

    kind: str
    role: str | None
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        1,
        6,
    ),
    SecretPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", SECRET, r"[0-9a-f]{24,}"),
    SecretPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|app|key)_?s?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]{{3,}})",
        group=1,
        weak=True,
    ),
    SecretPattern(
        "opaque",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])"
        r"[A-Za-z0-9+/]++={0,2}",
        weak=True,
    ),
    SecretPattern(
        "url",
        ENDPOINT,
        r"""(?:https?|s?ftp|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+""",
        weak=True,
    ),
    SecretPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w-]++\.[\w.:-]*\w)",
        1,
        weak=True,
    ),
)
# A blank line, or a line such as "[production]".
_SCOPE_DELIMITER = SecretPattern(
    "break", None, r"\n[\x20\t\r]*+(?:\[[^\]\n]*+\][\x20\t\r]*+)?(?=\n)"
)
_SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string, role: string, linked: boolean, match_start: long>>"


def find_secrets(
    documents: DataFrame,
    parts: Sequence[SecretPattern] = SECRET_PATTERNS,
    reach: int = 256,
) -> DataFrame:
    """Add `secrets`: the reported spans by start and then in the order of `parts`.

    A span has `start` and `end` in code points, the end excluded, its `kind` and `role`, and is `linked` if a
    complementary part lies in its scope: at any distance, or within `reach` characters if both are weak. Spans of
    different kinds may overlap. Every row is judged by its own whole text, whatever its id and however often it is
    repeated; a null or empty text has no spans. `match_start` is where the pattern's whole match begins, which for an
    assignment is at its name, ahead of the value that the span covers.
    """
    candidates = write_down(_find_candidates(documents, parts))
    reported = _link_candidates(candidates, reach).filter(col("linked") | ~col("weak"))
    in_order = array_sort(
        collect_list(
            struct("start", "part", "end", "kind", "role", "linked", "match_start")
        )
    )
    spans = transform(in_order, lambda span: span.dropFields("part"))
    found = reported.groupBy("document").agg(spans.alias("secrets"))
    return join_findings(documents, write_down(found)).withColumn(
        "secrets", coalesce("secrets", array().cast(_SPANS_SCHEMA))
    )


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[REDACTED]",
    parts: Sequence[SecretPattern] = SECRET_PATTERNS,
    reach: int = 256,
) -> DataFrame:
    """`find_secrets`, with each stretch of `text` that spans cover replaced by the placeholder.

    `secrets` refers to the original text. A text without spans, also a null one, stays as it is.
    """
    # With starts and ends sorted separately, the text from an end to the next start is covered by no span.
    gap_starts = array_prepend(array_sort("secrets.end"), lit(0).cast("long"))
    gap_ends = array_append(col("secrets.start"), length("text").cast("long") + 1)
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    uncovered = F.filter(
        gaps, lambda gap, number: (gap.end > gap.start) | (number == 0)
    )
    pieces = transform(
        uncovered, lambda gap: substring("text", gap.start + 1, gap.end - gap.start)
    )
    redacted = when(size("secrets") > 0, array_join(pieces, placeholder)).otherwise(
        col("text")
    )
    return find_secrets(documents, parts, reach).withColumn("text", redacted)


def _find_candidates(documents: DataFrame, parts: Sequence[SecretPattern]) -> DataFrame:
    """One row per candidate, with its span and the number of its scope. Only lengths leave the scan, never text."""
    parts = [*parts, _SCOPE_DELIMITER]
    *matches, breaks = (
        _extract_matches(part, number) for number, part in enumerate(parts)
    )
    scanned = documents.select("doc_id", "text", concat(*matches).alias("matches"))
    # An outer explode keeps the optimizer from running every pattern a second time as a filter.
    exploded = inline_outer(when(size("matches") > 0, concat("matches", breaks)))
    keyed = scanned.select(document_key().alias("document"), "text", "matches")
    steps = (
        keyed.select("document", exploded).filter(col("part").isNotNull()).distinct()
    )

    def of_part(field: str) -> Column:
        return lit([getattr(part, field) for part in parts])[col("part")].alias(field)

    end = F.sum("advance").over(
        Window.partitionBy("document", "part").orderBy("number")
    )
    scope = count_if(of_part("role").isNull()).over(
        Window.partitionBy("document").orderBy("start")
    )
    located = (
        steps.repartition("document")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
    )
    return (
        located.withColumns(
            {"scope": scope, "match_start": col("end") - col("match_length")}
        )
        .filter(of_part("role").isNotNull() & (col("length") >= of_part("min_length")))
        .select(
            "document",
            "scope",
            "match_start",
            "start",
            "end",
            "part",
            *map(of_part, ("kind", "role", "weak")),
        )
    )


def _extract_matches(part: SecretPattern, part_number: int) -> Column:
    """Per match: its `number`, how far its end lies beyond the previous one, and its own and its group's length."""
    whole, values = (
        regexp_extract_all("text", lit(part.pattern), group)
        for group in (0, part.group)
    )
    pieces = arrays_zip(
        split("text", part.pattern).alias("gap"),
        whole.alias("whole"),
        values.alias("value"),
    )
    steps = transform(
        F.filter(pieces, lambda piece: piece.whole.isNotNull()),
        lambda piece, number: struct(
            lit(part_number).alias("part"),
            number.alias("number"),
            (length(piece.gap) + length(piece.whole)).alias("advance"),
            length(piece.whole).alias("match_length"),
            length(piece.value).alias("length"),
        ),
    )
    return when(col("text").rlike(part.pattern), steps).otherwise(array())


def _link_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Add `linked`. Only two weak parts must be near each other; for the rest, one row per scope and side will do."""
    is_secret = col("role") == SECRET
    sides = candidates.groupBy("document", "scope", is_secret.alias("of_secrets"))
    offered = sides.agg(bool_and("weak").alias("all_weak"))
    wanted = _flag_nearby_complements(candidates, reach).withColumn(
        "of_secrets", ~is_secret
    )
    linked = col("near") | (
        col("all_weak").isNotNull() & ~(col("all_weak") & col("weak"))
    )
    joined = wanted.join(offered, ["document", "scope", "of_secrets"], "left")
    return joined.select(*candidates.columns, linked.alias("linked"))


def _flag_nearby_complements(candidates: DataFrame, reach: int) -> DataFrame:
    """Add whether a complementary part is `near`, by an interval join on stretches of `reach + 1` characters.

    The parts that touch a stretch are first reduced to their earliest start and latest end. A widened candidate is
    longer than a stretch, so it meets one of them exactly if it meets that hull, and no pairs of parts are formed.
    """

    def stretches(start: Column, end: Column) -> Column:
        return explode(
            sequence(floor(start / (reach + 1)), floor(end / (reach + 1)))
        ).alias("stretch")

    is_secret = col("role") == SECRET
    place = ["document", "scope", "stretch", "of_secrets"]
    offered = candidates.select(
        "*", stretches(col("start"), col("end")), is_secret.alias("of_secrets")
    )
    hulls = offered.groupBy(*place).agg(
        F.min("start").alias("earliest"), F.max("end").alias("latest")
    )

    low = col("start") - reach
    high = col("end") + reach
    wanted = candidates.select(
        "*", stretches(low, high), (~is_secret).alias("of_secrets")
    )
    meets = (col("earliest") <= high) & (col("latest") >= low)
    return (
        wanted.join(hulls, place, "left")
        .groupBy(*candidates.columns)
        .agg((count_if(meets) > 0).alias("near"))
    )
