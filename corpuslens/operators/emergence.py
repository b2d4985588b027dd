"""Which terms are newly and quickly growing, and which terms rise and fall together.

Both work on yearly paper shares: the share of a domain's papers in a year
whose cleaned list holds the term. Shares, unlike raw counts, do not rise just
because a domain publishes more papers each year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.columns import year_key
from corpuslens.functions.lexicons import Lexicons
from corpuslens.operators.terms import _tokens, _terms_of, top_terms
from corpuslens.sources.tables import domain_prefix_rows, with_domain_key


def yearly_paper_counts(papers: DataFrame, lex: Lexicons, domain: str, token_column: str = "cleaned_title",
                        kind: str = "word", terms: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(term counts per year, paper totals per year) for a domain family.

    Term counts are distinct ids per (year, term); totals are distinct ids per
    year. With ``terms`` the lists are reduced to those terms before exploding.
    """
    rows = domain_prefix_rows(papers, domain)
    df = _tokens(rows, token_column, lex).withColumn("year", year_key("submission_date"))
    listed = _terms_of("tokens", kind)
    if terms is not None:
        listed = F.array_intersect(listed, F.array(*[F.lit(t) for t in sorted(set(terms))]))
    else:
        listed = F.array_distinct(listed)
    counts = (
        df.select("year", "id", F.explode(listed).alias("term"))
        .groupBy("year", "term").agg(F.count_distinct("id").alias("papers"))
    )
    totals = df.groupBy("year").agg(F.count_distinct("id").alias("total"))
    return counts, totals


def term_emergence(papers: DataFrame, lex: Lexicons, domain: str = "cs", token_column: str = "cleaned_title",
                   recent_years: int = 3, min_papers: int = 3, min_growth: float = 2.0,
                   top_n: int | None = None) -> DataFrame:
    """Terms whose share of a domain's papers is newly and rapidly growing.

    The recent period is the last ``recent_years`` years that have papers; the
    prior period is everything before. For each term: its first year, paper
    counts and shares in both periods, and growth = recent share / prior share
    (null when the term is new). A term is emerging when it has at least
    ``min_papers`` recent papers and is either new in the recent period or its
    share grew at least ``min_growth`` times. All emerging terms are returned, or
    the first ``top_n``, ranked by recent share gained, then term.
    """
    counts, totals = yearly_paper_counts(papers, lex, domain, token_column)
    last = totals.agg(F.max(F.col("year").cast("int"))).first()[0]
    if last is None:
        return papers.sparkSession.createDataFrame(
            [], "rank int, term string, first_year string, recent_papers bigint, prior_papers bigint, "
                "recent_share double, prior_share double, growth double, new boolean")
    cut = last - int(recent_years)
    period_totals = totals.agg(
        F.sum(F.when(F.col("year").cast("int") > cut, F.col("total")).otherwise(0)).alias("recent_total"),
        F.sum(F.when(F.col("year").cast("int") <= cut, F.col("total")).otherwise(0)).alias("prior_total"),
    ).first()
    recent_total, prior_total = period_totals["recent_total"], period_totals["prior_total"]
    per_term = counts.groupBy("term").agg(
        F.min("year").alias("first_year"),
        F.sum(F.when(F.col("year").cast("int") > cut, F.col("papers")).otherwise(0)).cast("long").alias("recent_papers"),
        F.sum(F.when(F.col("year").cast("int") <= cut, F.col("papers")).otherwise(0)).cast("long").alias("prior_papers"),
    )
    recent_share = F.try_divide(F.col("recent_papers").cast("double"), F.lit(float(recent_total or 0)))
    prior_share = F.try_divide(F.col("prior_papers").cast("double"), F.lit(float(prior_total or 0)))
    scored = per_term.select(
        "term", "first_year", "recent_papers", "prior_papers",
        F.coalesce(recent_share, F.lit(0.0)).alias("recent_share"),
        F.coalesce(prior_share, F.lit(0.0)).alias("prior_share"),
        (F.col("prior_papers") == 0).alias("new"),
    ).withColumn("growth", F.when(~F.col("new"), F.try_divide(F.col("recent_share"), F.col("prior_share"))))
    emerging = scored.where(
        (F.col("recent_papers") >= min_papers) & (F.col("new") | (F.col("growth") >= min_growth))
    )
    order = [F.desc(F.col("recent_share") - F.col("prior_share")), F.asc("term")]
    ranked = emerging if top_n is None else emerging.orderBy(*order).limit(int(top_n))
    w = Window.orderBy(F.desc(F.col("recent_share") - F.col("prior_share")), F.asc("term"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "term", "first_year", "recent_papers", "prior_papers",
        "recent_share", "prior_share", "growth", "new",
    )


def term_surges(papers: DataFrame, lex: Lexicons, domain: str = "hep-ex",
                token_column: str = "cleaned_title") -> DataFrame:
    """The pivotal year of each word and word pair: the one in which its share of papers rose most.

    Each year is compared with the latest earlier year that has papers; a term
    without papers then had a share of 0. Terms that never rose are left out, and
    the earliest of equal rises (to 9 decimals) counts.
    """
    words, totals = yearly_paper_counts(papers, lex, domain, token_column, "word")
    pairs, _ = yearly_paper_counts(papers, lex, domain, token_column, "bigram")
    # One row per year, so one task orders a few dozen rows.
    years = totals.withColumn("year_before", F.lag("year").over(Window.orderBy("year")))
    shares = words.unionByName(pairs).join(F.broadcast(years), "year").withColumn("share", F.col("papers") / F.col("total"))
    by_year = Window.partitionBy("term").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year_before")
    before = F.when(follows, F.lag("share").over(by_year)).otherwise(0.0)
    rises = shares.withColumn("share_before", before)
    rises = rises.where(F.col("year_before").isNotNull()).withColumn("gain", F.col("share") - F.col("share_before"))
    row = F.struct(F.col("year").cast("int").alias("year"), "papers", "share", "share_before", "gain")
    largest = F.max_by(row, F.struct(F.round("gain", 9), -F.col("year").cast("int")))
    return rises.where(F.round("gain", 9) > 0).groupBy("term").agg(largest.alias("r")).select("term", "r.*")


def term_spread(papers: DataFrame, lex: Lexicons) -> DataFrame:
    """When each domain first used each word pair in a title, and in which order domains took it up.

    Domains that start on the same day share a position.
    """
    titles = with_domain_key(papers).select("domain_key", F.struct("id", "domain_key").alias("id"), "submission_date", "title")
    pairs = _tokens(titles, "cleaned_title", lex).select(
        "id.domain_key", "id.id", "submission_date", F.explode(F.array_distinct(_terms_of("tokens", "bigram"))).alias("term"))
    first = pairs.groupBy("term", "domain_key").agg(
        F.min("submission_date").alias("first_date"), F.count_distinct("id").alias("papers"))
    order = Window.partitionBy("term").orderBy("first_date")
    return first.withColumn("position", F.rank().over(order))


def term_correlation(papers: DataFrame, lex: Lexicons, domain: str = "hep-ex", terms: Sequence[str] | None = None,
                     token_column: str = "cleaned_title", kind: str = "word", top_n: int = 10) -> DataFrame:
    """Pearson correlation of the yearly paper shares of each pair of chosen terms.

    The terms are ``terms`` or, when not given, the domain's ``top_n`` terms by
    paper count. Each term's series covers every year from the domain's first to
    its last year with papers, a year without the term counting as share 0.
    Pairs come from the chosen term list (bounded by the request), never from
    pairing rows inside a data group: each term's series is gathered into one
    array (one element per year) and the two arrays of a pair are joined by term.
    """
    spark = papers.sparkSession
    if terms is None:
        terms = [r[kind] for r in top_terms(papers, lex, domain, token_column, top_n, kind).collect()]
    chosen = sorted({t for t in terms if t is not None})
    schema = "term_a string, term_b string, years int, correlation double"
    if len(chosen) < 2:
        return spark.createDataFrame([], schema)
    counts, totals = yearly_paper_counts(papers, lex, domain, token_column, kind, chosen)
    span = totals.agg(F.min(F.col("year").cast("int")).alias("lo"), F.max(F.col("year").cast("int")).alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], schema)
    years = list(range(span["lo"], span["hi"] + 1))
    shares = counts.join(totals, "year").select(
        "term", F.col("year").cast("int").alias("year"), (F.col("papers") / F.col("total")).alias("share")
    )
    by_term = shares.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("year", "share"))).alias("m"))
    vectors = by_term.select(
        "term",
        F.array(*[F.coalesce(F.try_element_at("m", F.lit(y)), F.lit(0.0)) for y in years]).alias("v"),
    )
    pairs = spark.createDataFrame([(a, b) for i, a in enumerate(chosen) for b in chosen[i + 1:]], "term_a string, term_b string")
    a = vectors.select(F.col("term").alias("term_a"), F.col("v").alias("va"))
    b = vectors.select(F.col("term").alias("term_b"), F.col("v").alias("vb"))
    joined = pairs.join(a, "term_a", "left").join(b, "term_b", "left")
    n = len(years)
    zero = F.array(*[F.lit(0.0)] * n)
    va, vb = F.coalesce("va", zero), F.coalesce("vb", zero)

    def total(arr):
        return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)

    ma, mb = total(va) / n, total(vb) / n
    cov = total(F.zip_with(va, vb, lambda x, y: (x - ma) * (y - mb)))
    sa = total(F.transform(va, lambda x: (x - ma) * (x - ma)))
    sb = total(F.transform(vb, lambda y: (y - mb) * (y - mb)))
    corr = F.try_divide(cov, F.sqrt(sa * sb))
    return joined.select("term_a", "term_b", F.lit(n).alias("years"), corr.alias("correlation")).orderBy(
        "term_a", "term_b")
