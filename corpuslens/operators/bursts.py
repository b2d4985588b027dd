"""Periods in which a term was used far more than usual.

Each year is either normal, with the term's overall share of papers, or a burst year
with twice that share. The marking of years that explains the counts best wins,
where every period has to make up for a fixed cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.lexicons import Lexicons
from corpuslens.operators.emergence import yearly_paper_counts


def _marking(total: Column, idle: Column, marks: Column) -> Column:
    """A marking of the years so far. Of two markings the greater is better: equal totals are told apart by burst years."""
    return F.struct(F.round(total, 9).alias("rounded"), idle.alias("idle"), total.alias("total"), marks.alias("marks"))


def _best_marks(gains: Column, cost: Column) -> Column:
    """Per year whether it is a burst year, in the marking with the largest gains less ``cost`` for each period."""
    none = F.array().cast("array<boolean>")
    start = F.struct(_marking(F.lit(0.0), F.lit(0), none).alias("normal"), _marking(F.lit(-1e300), F.lit(0), none).alias("burst"))

    def step(so_far: Column, gain: Column) -> Column:
        normal, burst = so_far["normal"], so_far["burst"]
        rested = F.greatest(normal, burst)
        opened = F.greatest(burst, _marking(normal["total"] - cost, normal["idle"], normal["marks"]))
        return F.struct(
            _marking(rested["total"], rested["idle"], F.array_append(rested["marks"], F.lit(False))).alias("normal"),
            _marking(opened["total"] + gain, opened["idle"] - 1, F.array_append(opened["marks"], F.lit(True))).alias("burst"),
        )

    return F.aggregate(gains, start, step, lambda end: F.greatest(end["normal"], end["burst"])["marks"])


def term_bursts(papers: DataFrame, lex: Lexicons, domain: str = "hep-ex", token_column: str = "cleaned_title") -> DataFrame:
    """First and last year, papers and strength of every burst of each word and word pair of a domain.

    Let ``n`` papers of a year include ``r`` with the term, and ``p`` be the term's share
    over all years. A burst year gains ``r * ln(2) + (n - r) * ln((1 - 2p) / (1 - p))``, and
    each unbroken period costs the logarithm of the number of years. ``strength`` is
    what a period gains less its cost. Terms in half of all papers or more have no
    bursts, years without papers are skipped, and repeated rows change nothing.
    """
    words, totals = yearly_paper_counts(papers, lex, domain, token_column, "word")
    pairs, _ = yearly_paper_counts(papers, lex, domain, token_column, "bigram")
    # One row per year, so this is a few dozen rows.
    years = sorted((int(r["year"]), r["total"]) for r in totals.where("year IS NOT NULL AND total > 0").collect())
    if not years:
        return papers.sparkSession.createDataFrame([], "term string, start_year int, end_year int, papers long, strength double")
    cost = F.log(F.lit(float(len(years))))
    by_year = F.map_from_entries(F.collect_list(F.struct(F.col("year").cast("int"), "papers")))
    share = F.sum("papers") / F.lit(float(sum(n for _, n in years)))
    terms = words.unionByName(pairs).groupBy("term").agg(by_year.alias("counts"), share.alias("p")).where(F.col("p") < 0.5)
    series = F.array(*(F.struct(F.lit(year).alias("year"), F.lit(n).alias("n")) for year, n in years))
    without = F.log((1 - 2 * F.col("p")) / (1 - F.col("p")))

    def counted(year: Column) -> Column:
        r = F.coalesce(F.try_element_at("counts", year["year"]), F.lit(0))
        return F.struct(year["year"].alias("year"), r.alias("r"), (r * F.log(F.lit(2.0)) + (year["n"] - r) * without).alias("gain"))

    marked = terms.select("term", F.transform(series, counted).alias("years")).withColumn("marks", _best_marks(F.col("years.gain"), cost))
    burst_years = marked.select("term", F.posexplode(F.arrays_zip("years", "marks")).alias("i", "y")).where("y.marks")
    period = F.col("i") - F.row_number().over(Window.partitionBy("term").orderBy("i"))
    return (
        burst_years.select("term", "y.years.*", period.alias("period")).groupBy("term", "period")
        .agg(F.min("year").alias("start_year"), F.max("year").alias("end_year"), F.sum("r").alias("papers"),
             (F.sum("gain") - cost).alias("strength"))
        .drop("period")
    )
