"""Citation impact metrics: the disruption index and delayed recognition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero
from citelapse.operators.graph import CitationGraph
from citelapse.operators.structure import find_triangles
from citelapse.plans.workspace import materialize


def disruption_scores(graph: CitationGraph) -> DataFrame:
    """Return ``(node_id, n_citers, n_consolidating, disruption)`` for each cited paper.

    A citing paper is *consolidating* if it also cites one of the paper's references.
    ``disruption`` is the fraction of non-consolidating citers minus the fraction of consolidating
    ones: 1 if the paper is never cited with its references, and -1 if it always is. This is the
    index of Funk and Owen-Smith (2017) without its term for papers that cite only the references.
    """
    links = materialize(graph.links.select("a", "b", "a_cites_b", "b_cites_a"))
    forward, backward = (
        f"if({src}_cites_{dst}, named_struct('src', {src}, 'dst', {dst}), NULL)"
        for src, dst in ("ab", "ba")
    )
    links = links.selectExpr(
        "a", "b", f"array_compact(array({forward}, {backward})) AS citations"
    )
    # In a triangle, a citation is consolidating if both of its endpoints cite the third node.
    consolidating = (
        find_triangles(links, "citations")
        .selectExpr("flatten(sides) AS around")
        .selectExpr("around", "inline(around)")
        .filter(
            "exists(around, x -> x.src = src AND array_contains(around, (dst AS src, x.dst)))"
        )
        .selectExpr("src", "dst", "true AS consolidates")
        .distinct()
    )
    return (
        links.selectExpr("inline(citations)")
        .join(consolidating, ["src", "dst"], "left")
        .groupBy(F.col("dst").alias("node_id"))
        .agg(
            F.count("*").alias("n_citers"),
            F.count("consolidates").alias("n_consolidating"),
        )
        .withColumn("disruption", 1 - 2 * F.col("n_consolidating") / F.col("n_citers"))
    )


def delayed_recognition(graph: CitationGraph, plausible_age: int = 50) -> DataFrame:
    """Return ``(node_id, peak_age, peak_citers, beauty, odd_years)`` for each cited paper.

    ``beauty`` is the coefficient of Ke, Ferrara, Radicchi and Flammini (2015). For each year up to
    a paper's citation peak, it sums the deficit against a straight reference line to that peak,
    relative to that year's citations. It is high for papers that were rarely cited for a long time.

    A citation that predates the paper counts at age 0. Such a citation, or one after more than
    ``plausible_age`` years, sets ``odd_years``, as a mistyped year can greatly inflate the score.
    """
    age = F.col("age")
    count = F.col("count")
    gap = F.col("gap")
    histories = (
        graph.citations.selectExpr(
            "dst AS node_id", "bigint(src_year) - dst_year AS gap"
        )
        .groupBy("node_id", F.greatest(gap, F.lit(0)).alias("age"))
        .agg(
            F.count("*").alias("count"),
            F.bool_or(~gap.between(0, plausible_age)).alias("odd"),
        )
        .groupBy("node_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(age, count))).alias("history"),
            F.min_by(age, F.struct(-count, age)).alias("peak_age"),
            F.max(count).alias("peak_citers"),
            coalesce_zero(F.max(F.when(age == 0, count))).alias("start"),
            F.bool_or("odd").alias("odd_years"),
        )
    )
    # Scale all terms by the peak age to keep the sums integer-valued for as long as possible.
    peak_age = F.col("peak_age").cast("double")
    start = F.col("start")
    peak = F.col("peak_citers")
    cited_years = F.filter("history", lambda year: year["age"] <= peak_age)

    def reference_line(year: Column) -> Column:
        return start * peak_age + (peak - start) * year["age"].cast("double")

    def add_deficit(acc: Column, year: Column) -> Column:
        return acc + (reference_line(year) - year["count"] * peak_age) / year["count"]

    # Uncited years may be too many to enumerate. Their deficit equals the reference line's value.
    line_sum = peak_age * (peak_age + 1) * (start + peak) / 2
    uncited_sum = F.aggregate(
        cited_years, line_sum, lambda acc, year: acc - reference_line(year)
    )
    total_deficit = uncited_sum + F.aggregate(cited_years, F.lit(0.0), add_deficit)
    beauty = (total_deficit / F.greatest(peak_age, F.lit(1))).alias("beauty")
    return histories.select("node_id", "peak_age", "peak_citers", beauty, "odd_years")
