"""Evaluate any number of Boolean query trees, of any depth, stored as a table of nodes.

A node has ``node_id``, ``parent_id`` (null for a root), ``occur`` (``must``, ``filter``, ``should``
or ``must_not``), ``kind``, ``terms`` and ``min_should_match``. The kinds are ``boolean``, ``term``,
``prefix``, ``phrase`` and ``all``; any other matches nothing. Nodes that are unreachable from a
root are ignored.

A small forest is compiled to one expression and evaluated in a single scan. A large or very deep
one is evaluated with joins, level by level.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hoursift.functions.text import sql_string
from hoursift.operators.collection import DOC_ID, Collection
from hoursift.operators.ordering import number_rows
from hoursift.operators.term_lists import (
    FOUND,
    find_keys_by_doc_id,
    phrase_key,
    prefix_key,
)
from hoursift.plans.terms import Terms
from hoursift.sources.scratch import StagedTable, collect_if_small, stage_table

Children = dict[int | None, list[Row]]

_REQUIRED_OCCURS = ("must", "filter")
_OCCURS = (*_REQUIRED_OCCURS, "should", "must_not")

# Above these limits, a single expression is slower than joins, or too deep for Catalyst.
_MAX_EXPRESSION_NODES = 2_000
_MAX_EXPRESSION_DEPTH = 16


def search_query_trees(
    collection: Collection, field: str, nodes: DataFrame
) -> DataFrame:
    """Search a text field and return one row per tree and hit: ``root_id`` and the record."""
    kind, terms = F.col("kind"), F.col("terms")
    key = (
        F.when(kind == "term", phrase_key(F.slice(terms, 1, 1)))
        .when(kind == "phrase", phrase_key(terms))
        .when(kind == "prefix", prefix_key(F.get(terms, 0)))
    )
    valid_nodes = nodes.where(
        F.col("parent_id").isNull() | F.col("occur").isin(*_OCCURS)
    )
    forest = valid_nodes.select(
        "node_id", "parent_id", "occur", "kind", "min_should_match", key.alias("key")
    )
    collected_nodes = collect_if_small(forest)
    children: Children = defaultdict(list)
    for node in collected_nodes or ():
        children[node["parent_id"]].append(node)
    if collected_nodes is not None and _fits_one_expression(children):
        hits = _evaluate_inline(collection, field, children)
    else:
        forest = stage_table(forest, "query-nodes").rows
        matches = stage_table(
            find_keys_by_doc_id(collection, field, forest.select("key")), "found"
        ).rows
        documents = collection.rows.withColumn(DOC_ID, collection.identity(field))
        hits = _evaluate_by_level(documents, matches, forest)
    return hits.select("root_id", *collection.doc.record_columns())


def _fits_one_expression(children: Children) -> bool:
    level, node_count = children[None], 0
    for _ in range(_MAX_EXPRESSION_DEPTH):
        node_count += len(level)
        level = [child for node in level for child in children[node["node_id"]]]
    return not level and node_count <= _MAX_EXPRESSION_NODES


def _evaluate_inline(
    collection: Collection, field: str, children: Children
) -> DataFrame:
    """Evaluate all trees in one scan, using each document's matched terms and space-joined tokens."""
    nodes = [node for siblings in children.values() for node in siblings]
    query_terms = {
        term for node in nodes if node["key"] for term in node["key"].split(" ")
    }
    tokens = collection.doc.tokens(field)
    padded_text = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))
    match_columns = F.struct(
        Terms(field, sorted(query_terms)).occurrences(collection.doc).alias("_words"),
        F.when(F.size(tokens) > 0, padded_text).otherwise("").alias("_spaced"),
    )
    ids = [
        f"if({_node_to_sql(root, children)}, {root['node_id']}L, NULL)"
        for root in children[None]
    ]
    # A lambda excludes the projection from whole-stage codegen, which would put all trees in one
    # method that is too large for the JVM to compile and therefore runs three times slower.
    codegen_barrier = F.exists(F.array("_spaced"), lambda text: text.isNotNull())
    return (
        collection.analyzed(field)
        .rows.select("*", F.inline(F.array(match_columns)))
        .withColumn(
            "_roots", F.when(codegen_barrier, F.expr(f"array({', '.join(ids)})"))
        )
        .withColumn("root_id", F.explode_outer(F.col("_roots").cast("array<long>")))
        .where(F.col("root_id").isNotNull())
    )


def _node_to_sql(node: Row, children: Children) -> str:
    """Compile a node to a SQL predicate, avoiding the Column API's JVM call for every operator."""
    if node["key"] is not None:
        return _leaf_to_sql(node["kind"], node["key"])
    if node["kind"] != "boolean":
        return str(node["kind"] == "all")

    def compile_clauses(*occurs: str) -> list[str]:
        child_nodes = children[node["node_id"]]
        return [
            _node_to_sql(child, children)
            for child in child_nodes
            if child["occur"] in occurs
        ]

    predicates = compile_clauses(*_REQUIRED_OCCURS)
    optional = compile_clauses("should")
    min_matches = max(node["min_should_match"] or 0, 0 if predicates else 1)
    if min_matches > len(optional):
        return "false"
    if min_matches == 1:
        predicates.append(f"({' OR '.join(optional)})")
    elif min_matches > 1:
        predicates.append(
            f"size(array_remove(array({', '.join(optional)}), false)) >= {min_matches}"
        )
    predicates += [f"NOT {clause}" for clause in compile_clauses("must_not")]
    return f"({' AND '.join(predicates)})"


def _leaf_to_sql(kind: str, key: str) -> str:
    if kind == "prefix":
        return f"contains(_spaced, {sql_string(' ' + key[:-1])})"
    first, *rest = key.split(" ")
    predicate = f"array_contains(_words, {sql_string(first)})"
    return (
        f"({predicate} AND contains(_spaced, {sql_string(f' {key} ')}))"
        if rest
        else predicate
    )


def _evaluate_by_level(
    documents: DataFrame, matches: DataFrame, forest: DataFrame
) -> DataFrame:
    """Evaluate the trees bottom-up, one level at a time.

    Each node has a default value (``usual``): its result for a document that matches no leaf. Only
    the exceptions, the (document, node) pairs that differ from the default, are propagated. The
    cost therefore scales with the number of matches rather than documents times nodes.
    """
    matches = matches.select(DOC_ID, F.explode(F.array_distinct(FOUND)).alias("key"))
    nodes = exceptions = None
    for level in reversed(_levels(forest)):
        nodes = stage_table(_with_default_value(level, nodes), "usual-values")
        level_exceptions = matches.join(nodes.for_lookup(), "key")
        if exceptions is not None:
            level_exceptions = level_exceptions.unionByName(
                _propagate_exceptions(exceptions, nodes)
            )
        columns = (DOC_ID, "node_id", "parent_id", "occur", "usual")
        exceptions = stage_table(level_exceptions.select(*columns), "exceptions").rows

    pairs = exceptions.where("NOT usual").select(DOC_ID, "node_id")
    catch_all_roots = nodes.rows.where("usual").select("node_id")
    if not catch_all_roots.isEmpty():
        candidate_pairs = _cross_join_roots(
            documents.select(DOC_ID).distinct(), catch_all_roots
        )
        pairs = pairs.union(
            candidate_pairs.join(exceptions, [DOC_ID, "node_id"], "left_anti")
        )
    return pairs.withColumnRenamed("node_id", "root_id").join(documents, DOC_ID)


def _levels(forest: DataFrame) -> list[DataFrame]:
    """Return the nodes at each depth, roots first. Terminates because each node has one parent."""
    levels = [stage_table(forest.where(F.col("parent_id").isNull()), "tree-level")]
    while True:
        parents = levels[-1].for_lookup().where(F.col("kind") == "boolean")
        children = forest.join(
            parents.select(F.col("node_id").alias("parent_id")), "parent_id"
        )
        level = stage_table(children, "tree-level")
        if level.count == 0:
            return [staged.rows for staged in levels]
        levels.append(level)


def _boolean_value(failure_count: Column, optional_count: Column) -> Column:
    return (failure_count == 0) & (optional_count >= F.col("needed"))


def _fails_parent() -> Column:
    """Return whether a node's default value prevents its parent from matching."""
    occur, default = F.col("occur"), F.col("usual")
    return (occur.isin(*_REQUIRED_OCCURS) & ~default) | (
        (occur == "must_not") & default
    )


def _with_default_value(level: DataFrame, child_level: StagedTable | None) -> DataFrame:
    """Add the default value (``usual``) and default child counts (``failures``, ``optional``)."""
    children = (
        level.withColumn("usual", F.lit(False)).limit(0)
        if child_level is None
        else child_level.rows
    )
    child_counts = children.groupBy(F.col("parent_id").alias("node_id")).agg(
        F.count_if(F.col("occur").isin(*_REQUIRED_OCCURS)).alias("required"),
        F.count_if(_fails_parent()).alias("failures"),
        F.count_if((F.col("occur") == "should") & F.col("usual")).alias("optional"),
    )
    kind = F.col("kind")
    default = F.when(
        kind == "boolean", _boolean_value(F.col("failures"), F.col("optional"))
    )
    return (
        level.join(child_counts, "node_id", "left")
        .fillna(0, ["required", "failures", "optional"])
        .withColumn(
            "needed",
            F.greatest("min_should_match", (F.col("required") == 0).cast("int")),
        )
        .withColumn("usual", default.otherwise(kind == "all"))
    )


def _propagate_exceptions(exceptions: DataFrame, parents: StagedTable) -> DataFrame:
    """Return the (document, parent) pairs where child exceptions flip the parent's default."""
    is_optional = F.col("occur") == "should"
    failures_delta = F.when(is_optional, 0).when(_fails_parent(), -1).otherwise(1)
    optional_delta = F.when(~is_optional, 0).when(F.col("usual"), -1).otherwise(1)
    deltas = exceptions.groupBy(DOC_ID, F.col("parent_id").alias("node_id")).agg(
        F.sum(failures_delta).alias("more_failures"),
        F.sum(optional_delta).alias("more_optional"),
    )
    value = _boolean_value(
        F.col("failures") + F.col("more_failures"),
        F.col("optional") + F.col("more_optional"),
    )
    changed = deltas.join(parents.for_lookup(), "node_id").where(
        value != F.col("usual")
    )
    return changed.drop("more_failures", "more_optional")


def _cross_join_roots(documents: DataFrame, roots: DataFrame) -> DataFrame:
    """Cross join documents with roots that match by default; all but the exceptions are hits."""
    numbered_roots = stage_table(
        number_rows(roots, [], ["node_id"], "_number"), "catch-all-roots"
    )
    root_numbers = F.sequence(F.lit(1).cast("long"), F.lit(numbered_roots.count))
    pairs = documents.withColumn("_number", F.explode(root_numbers))
    return pairs.join(numbered_roots.for_lookup(), "_number").select(DOC_ID, "node_id")
