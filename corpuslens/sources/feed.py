"""Parsing landed Atom feed entries into the raw paper schema, with a rejects output.

Entries are parsed with ``from_xml`` against a declared schema in PERMISSIVE
mode, so a bad entry becomes a row with a reason instead of stopping the run.
The namespace prefix of ``primary_category`` varies between feeds while the
namespace stays the same, so prefixes are ignored when matching elements.
Feeds that land as XML files are read the same way with the XML file source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.session import staged

# Declared schema of one <entry>: element texts, author names, category terms.
ENTRY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("author", T.ArrayType(T.StructType([T.StructField("name", T.ArrayType(T.StringType()))]))),
    T.StructField("primary_category", T.StructType([T.StructField("_term", T.StringType())])),
    T.StructField("category", T.ArrayType(T.StructType([T.StructField("_term", T.StringType())]))),
    T.StructField("_corrupt_record", T.StringType()),
])

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
}

# The one accepted form of a publication instant: yyyy-MM-ddTHH:mm:ssZ, with an
# hour of 0 to 23 and a minute and second of 0 to 59. The calendar date is
# checked separately, so month 13 or February 30 are rejected too.
PUBLISHED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z$"

FEED_COLUMNS = ["entry_seq", "title", "summary", "submission_date", "id", "author", "primary_category",
                "categories", "query_domain", "landed_at"]
REJECT_COLUMNS = ["entry_seq", "request_id", "landed_at", "reason", "entry_xml"]


# A text is parsed inside an element of its own, which shows whether it is one
# element or several, and whether other text stands beside it. Elements that are
# not named entry are only counted.
_WRAPPED_SCHEMA = T.StructType([
    T.StructField("entry", T.ArrayType(T.StructType([f for f in ENTRY_SCHEMA.fields if f.name != "_corrupt_record"]))),
    T.StructField("xs_any", T.ArrayType(T.StringType())),
    T.StructField("_VALUE", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])


def _wrapped(xml: Column) -> Column:
    # Named by a hash of the text, which therefore can't close the element itself.
    name = F.concat(F.lit("landed-"), F.sha2(xml, 256))
    return F.from_xml(F.concat(F.lit("<"), name, F.lit(">"), xml, F.lit("</"), name, F.lit(">")), _WRAPPED_SCHEMA, XML_OPTIONS)


def parse_entries(entries: DataFrame, stage: bool = False) -> DataFrame:
    """Landed entries with their parse: ``e`` (the parsed struct), ``reason`` and ``published_date``.

    reason is 'malformed' when the XML is not one well-formed element of any name,
    'missing_published' when published is absent or empty, and 'bad_timestamp'
    when it is not a valid UTC instant of the form yyyy-MM-ddTHH:mm:ssZ. The
    submission date is the date part of that UTC instant, whatever the session
    time zone. With ``stage`` the parse is stored on shared storage first: a job
    that reads it more than once then parses each entry once.
    """
    # Exploding a list of one keeps Spark from repeating the parse for each field that is read.
    parsed = entries.select("*", F.explode(F.array(_wrapped(F.col("entry_xml")))).alias("w"))
    if stage:
        parsed = staged(parsed, "parsed-entries")
    beside = F.coalesce(F.trim(F.translate("w._VALUE", "\n\r\t", "   ")), F.lit(""))
    named, others = (F.coalesce(F.size(f"w.{c}"), F.lit(0)) for c in ("entry", "xs_any"))
    named, others = F.greatest(named, F.lit(0)), F.greatest(others, F.lit(0))
    single = F.col("w._corrupt_record").isNull() & (named + others == 1) & (beside == "")
    own = [f for f in ENTRY_SCHEMA.fields if f.name != "_corrupt_record"]
    other = F.from_xml("entry_xml", T.StructType(own), XML_OPTIONS)
    parsed = parsed.withColumn("single", F.coalesce(single, F.lit(False))).withColumn(
        "e", F.when(named > 0, F.try_element_at("w.entry", F.lit(1))).when(others > 0, other)
    )
    return _with_reason(parsed.drop("w"), F.col("e"), ~F.col("single")).drop("single")


def _with_reason(parsed: DataFrame, e: Column, malformed: Column) -> DataFrame:
    published = e.getField("published")
    day = F.try_to_date(published.substr(1, 10), "yyyy-MM-dd")
    reason = (
        F.when(malformed, F.lit("malformed"))
        .when(published.isNull() | (published == ""), F.lit("missing_published"))
        .when(~published.rlike(PUBLISHED_PATTERN) | day.isNull(), F.lit("bad_timestamp"))
    )
    return parsed.withColumn("reason", reason).withColumn("published_date", day)


def read_feed_files(spark, path: str, query_domain: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(papers, rejects) of Atom feed files, one row per <entry>, read by the XML file source.

    Uses ``rowTag=entry`` with the declared entry schema; an entry that does not
    parse lands in ``rejects`` with its text and reason. ``query_domain`` is the
    category the files answered, when known.
    """
    raw = (
        spark.read.format("xml").option("rowTag", "entry").options(**XML_OPTIONS).schema(ENTRY_SCHEMA).load(path)
    )
    rows = raw.select(
        F.struct(*[F.col(f.name) for f in ENTRY_SCHEMA.fields]).alias("e"),
        F.col("_corrupt_record").alias("entry_xml"),
        F.lit(query_domain).cast("string").alias("query_domain"),
        F.lit(None).cast("long").alias("entry_seq"),
        F.lit(None).cast("long").alias("request_id"),
        F.current_timestamp().alias("landed_at"),
    )
    parsed = _with_reason(rows, F.col("e"), F.col("e._corrupt_record").isNotNull())
    return accepted_papers(parsed).drop("entry_seq"), rejected_entries(parsed).drop("entry_seq", "request_id")


def accepted_papers(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw paper rows of the accepted entries of :func:`parse_entries` (plus ``extra`` columns)."""
    e, no_names = F.col("e"), F.array().cast("array<string>")
    return parsed.where(F.col("reason").isNull()).select(
        "entry_seq",
        e.getField("title").alias("title"),
        e.getField("summary").alias("summary"),
        F.col("published_date").alias("submission_date"),
        e.getField("id").alias("id"),
        F.coalesce(F.flatten(F.transform(e.getField("author"), lambda a: F.coalesce(a.getField("name"), no_names))),
                   no_names).alias("author"),
        e.getField("primary_category").getField("_term").alias("primary_category"),
        F.coalesce(F.transform(e.getField("category"), lambda c: c.getField("_term")),
                   F.array().cast("array<string>")).alias("categories"),
        "query_domain",
        "landed_at",
        *extra,
    )


def rejected_entries(parsed: DataFrame) -> DataFrame:
    """Entries that cannot become paper rows, with the reason, copied unchanged."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def feed_to_papers(entries: DataFrame) -> DataFrame:
    """Accepted entries as raw paper rows; every landing of an entry gives its own row.

    Rows come in no particular order: a global sort of every landing would cost
    a sampling job and a full shuffle and is left to callers that need it.
    """
    return accepted_papers(parse_entries(entries))


def feed_rejects(entries: DataFrame) -> DataFrame:
    """Landed entries that cannot be parsed, each with its reason."""
    return rejected_entries(parse_entries(entries))
