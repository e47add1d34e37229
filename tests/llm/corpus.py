"""Small test corpora and shared assertions. All texts are synthetic."""

import random
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import create_df

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = """
    row doc variant data cut shared firsts spans kept score terms tree fingerprint label size taken
    origin rank slot shard key sort_key before pages passages n_words offset sequence_id a.b
""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ré ñu".split()


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate random text with nine words per sentence and four sentences per line."""
    tokens = words(seed, n_words)
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty and blank texts, null and extreme ids, and duplicates.

    The duplicates include both identical rows and one id with two different texts.
    """
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n"),
        (1004, "x"),
        (1005, "\N{GRINNING FACE} 中文 \0 İ\N{NO-BREAK SPACE}ẞ"),
        (None, None),
        (None, generate_prose(901)),
        (None, generate_prose(902)),
        (-(2**63), generate_prose(903)),
        (2**63 - 2, generate_prose(903)),
        (1006, generate_prose(904)),
        (1006, generate_prose(904)),
        (1007, generate_prose(905)),
        (1007, generate_prose(906)),
    ]


def create_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` as map columns, which Spark can neither hash nor sort."""
    map_col = F.create_map(F.lit("own"), F.lit(1))
    return df.select("*", *(map_col.alias(name) for name in CLASHING_COLUMNS))


def assert_preserves_clashing_columns(
    df: DataFrame, overwritten: set[str] = frozenset()
) -> None:
    row = df.first().asDict()
    assert len(row) == len(df.columns)
    assert {name for name in CLASHING_COLUMNS if row[name] != {"own": 1}} == overwritten


def components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    adjacency = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for node in nodes:
        if node not in component_by_node:
            component, frontier = {node}, {node}
            while (
                frontier := set().union(*map(adjacency.__getitem__, frontier))
                - component
            ):
                component |= frontier
            component_by_node |= dict.fromkeys(component, frozenset(component))
    return component_by_node


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
