"""Convert reply trees to formatted training conversations using only built-in functions.

Paths are resolved on ids by pointer jumping. Each self-join doubles the distance to the referenced
ancestor and accumulates scores, so a depth of ``d`` takes ``log2(d)`` joins. Leaves are then
ranked, and the same pointers expand each selected leaf into its path. Message text is joined last.
Trees can be any size, but each selected path becomes one row and must fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.chat_template import ChatTemplate
from farelake.llm.columns import text_or_empty
from farelake.operators.joins import lookup_join
from farelake.runtime.workspace import materialize


def _node_key(id_column: str) -> Column:
    """Build a null-safe message join key. Unlike plain columns, structs match on null fields."""
    return F.struct("conv_id", F.col(id_column).alias("id"))


def _resolve_ancestors(paths: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each ``node``'s ``depth`` and ``score`` from its root, plus ancestor jump tables.

    The tables point 1, 2, 4, ... levels up. A partial path covers ``depth`` messages and continues
    at ``above``. If an iteration resolves no paths, only cycles remain.
    """
    jump_tables, previous_count = [], None
    while True:
        unresolved = paths.filter(F.col("above").isNotNull())
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_count):
            return paths.filter(F.col("above").isNull()), jump_tables
        jump_tables.append(unresolved.select("node", "above"))
        ancestors = paths.toDF("above", "beyond", "upper_depth", "upper_score")
        extended = lookup_join(unresolved, ancestors, ["above"], "node", "left").select(
            "node",
            "beyond",
            F.col("depth") + F.coalesce("upper_depth", F.lit(0)),
            F.col("score") + F.coalesce("upper_score", F.lit(0.0)),
        )
        paths = materialize(
            paths.filter(F.col("above").isNull()).union(extended).hint("rebalance")
        )
        previous_count = unresolved_count


def select_best_branches(tree: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on the highest-scoring root-to-leaf paths.

    ``tree`` has one row per ``conv_id`` and ``message_id``, with ``parent_id`` and ``score``.
    The output columns are ``node``, ``branch``, ``score`` and ``position``.
    """
    parent = F.col("parent_id")
    tree = tree.withColumn("parent_id", parent.cast(tree.schema["message_id"].dataType))
    has_parent = parent.isNotNull() & ~parent.eqNullSafe(F.col("message_id"))
    edges = materialize(
        tree.select(
            _node_key("message_id").alias("node"),
            F.when(has_parent, _node_key("parent_id")).alias("above"),
            F.lit(1).cast("bigint").alias("depth"),
            F.expr("coalesce(nanvl(double(score), 0), 0) AS score"),
        )
    )
    paths, jump_tables = _resolve_ancestors(edges)
    parents = edges.select(F.col("above").alias("node")).distinct()
    window = Window.partitionBy("node.conv_id").orderBy(
        F.desc("score"), F.desc("depth"), "node"
    )
    leaves = paths.join(parents, "node", "anti").withColumn(
        "branch", F.row_number().over(window)
    )
    if branches is not None:
        leaves = leaves.filter(F.col("branch") <= branches)

    nodes = leaves.select("branch", "score", "node", F.col("depth").alias("position"))
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = F.struct("node", "position")
        ancestor_pos = F.col("position") - 2**level
        ancestor = F.struct(
            F.col("above").alias("node"), ancestor_pos.alias("position")
        )
        expanded = F.when(ancestor_pos >= 1, F.array(current, ancestor)).otherwise(
            F.array(current)
        )
        nodes = nodes.join(jump_table, "node", "left").select(
            "branch", "score", F.inline(expanded)
        )
    return materialize(nodes)


def _format_branches(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render messages with ``role`` and ``text`` into one row per ``conv_id`` and ``branch``."""
    keys = ["conv_id", "branch"]
    order = ["position", "role", "text"]
    window = (
        Window.partitionBy(keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn = F.concat(template.header(F.col("role")), "body", F.lit(template.turn_end))
    length = F.octet_length("body")
    start = (F.col("end") - len(template.turn_end.encode()) - length).cast("int")
    span = F.struct(start.alias("start"), length.alias("length"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "turn")))
    return (
        messages.withColumn("body", template.escape(F.col("text")))
        .withColumn("turn", turn)
        .withColumn("end", F.sum(F.octet_length("turn")).over(window))
        .withColumn("span", F.when(F.col("role").isin(*template.loss_roles), span))
        .groupBy(*keys)
        .agg(
            F.max("score").alias("score"),
            F.concat_ws("", sorted_turns["turn"]).alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def _select_message_contents(messages: DataFrame, id_column: str) -> DataFrame:
    role = text_or_empty("role").alias("role")
    text = text_or_empty("text").alias("text")
    return messages.select(_node_key(id_column).alias("node"), role, text)


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, or all paths if None.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``conv_id``, the rank ``branch``, the path's total ``score``, the ``formatted``
    text, and ``loss_spans``: the ``start`` and ``length`` in UTF-8 bytes of each training target.

    Ties are broken by longest path, then smallest leaf id. Null or NaN scores are treated as 0, and
    a null role or text as empty. Texts are not truncated, and null is a valid id. A message whose
    parent is null, missing or itself is a root; messages in or below a longer cycle have no root
    and are dropped. Messages are deduplicated by id, using the smallest parent, highest score and
    first role and text in sort order. Other columns are ignored. Empty input returns no rows.
    """
    tree = messages.groupBy("conv_id", "message_id").agg(
        F.min("parent_id").alias("parent_id"), F.max("score").alias("score")
    )
    first_content = F.min(F.struct("role", "text")).alias("said")
    contents = (
        _select_message_contents(messages, "message_id")
        .groupBy("node")
        .agg(first_content)
        .select("node", "said.*")
    )
    selected = contents.join(select_best_branches(tree, branches), "node").select(
        "node.conv_id", "*"
    )
    return _format_branches(selected.repartition("conv_id", "branch"), template)


def format_turn_logs(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows as single-branch trees.

    Each turn replies to the previous one, and null turns sort last. All rows are preserved; rows
    with the same turn are ordered by role and text. Otherwise matches :func:`format_reply_trees`.
    """
    conversation_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("message_id")
    )
    turn_ids = turns.select("conv_id", F.col("turn").alias("message_id")).distinct()
    previous_id = F.lag("message_id").over(conversation_window)
    tree = turn_ids.withColumns({"parent_id": previous_id, "score": F.lit(0)})
    # Each log ends up in one task anyway, so match its rows to path nodes there in one shuffle.
    combined = select_best_branches(tree).unionByName(
        _select_message_contents(turns, "turn"), allowMissingColumns=True
    )
    partitioned = combined.select("node.*", "*").drop("node").repartition("conv_id")
    turn_window = Window.partitionBy("conv_id", "id")
    path_columns = {
        name: F.max(name).over(turn_window) for name in ("branch", "score", "position")
    }
    return _format_branches(
        partitioned.withColumns(path_columns).filter(F.isnotnull("text")), template
    )
