"""Build a prefix trie over conversation turns and compute the savings from prefix caching.

The trie is built bottom-up. At each depth, starting from the deepest, conversations that end there are combined with
the partial aggregates carried up from the level below (the survivors). Rows with the same prefix merge into one node,
which drops its last turn and is carried up a level. Subtree totals accumulate along the way, so each node is complete
as soon as it is created.

One shuffle per depth would mean hundreds of shuffles, so each task builds whole subtrees, up to a size limit. The
subtree roots are pre-aggregated before the next shuffle, and the few hot nodes, such as a common system prompt, are
built from them in the same way. Texts are hashed map-side and never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b, sha256
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.llm.frames import null_to_empty
from tieout.operators.skew import lookup_join
from tieout.scratch import stage, stage_with_metrics
from tieout.sizing import shuffle_partitions

# A subtree is assigned to one task if its distinct conversations total at most TURNS_PER_TASK turns. The first pass
# does most of the work, so it lowers the limit as far as _FEW_TURNS to balance the load across tasks.
_FEW_TURNS, TURNS_PER_TASK = 500, 200_000
NODE_COLUMNS = (
    "node",
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

_ROOT = b""
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# A node is considered hot when at least this many conversations in its subtree are sampled.
_CROWDED_SAMPLE = 16
_IDS_PER_BLOCK, _ROWS_AT_A_TIME = 1 << 12, 1000
_PEELED = pa.schema(
    {
        "node": pa.binary(),
        **dict.fromkeys(NODE_COLUMNS[1:], pa.int64()),
        "path": pa.list_(pa.binary()),
        "costs": pa.list_(pa.int64()),
    }
)


def build_conversation_paths(
    turns: DataFrame, ids: DataFrame | None = None, cost: Column | None = None
) -> DataFrame:
    """Materialize one row per ``conv_id`` with its trie ``path``, per-turn ``costs`` and terminal ``node``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or text is
    treated as empty. Turns are ordered by ``turn``, nulls first, with ties broken by content hash. Duplicate rows count
    as separate turns, and rows with a null ``conv_id`` are dropped. Pass ``ids`` to include conversations with no
    turns. ``cost`` must depend only on a turn's role and text, and defaults to the text length in bytes.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    cost = (F.octet_length(text) if cost is None else cost).cast("long")
    steps = turns.select(
        "conv_id",
        F.struct("turn", digest.alias("digest"), cost.alias("cost")).alias("step"),
    )
    if ids is not None:
        steps = steps.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    sorted_steps = F.sort_array(F.collect_list("step")).alias("steps")
    conversations = steps.dropna(subset="conv_id").groupBy("conv_id").agg(sorted_steps)
    path = F.arrow_udf(_chain_hashes, "array<binary>")(F.col("steps.digest"))
    paths = conversations.select(
        F.col("conv_id").cast("long"),
        path.alias("path"),
        F.col("steps.cost").alias("costs"),
    )
    return stage(paths, "conversations").withColumn("node", _last_node())


def build_prefix_trie(
    paths: DataFrame, turns_per_task: int = TURNS_PER_TASK
) -> DataFrame:
    """Return one row of ``NODE_COLUMNS`` per distinct prefix from :func:`build_conversation_paths`, plus the root.

    A node's members are the conversations that share its prefix, and ``conv_id`` is their minimum id. ``n_leaves``
    counts the leaves in its subtree. ``saved_tokens`` sums, over that subtree, each node's last-turn cost times its
    member count minus one. Empty input produces no nodes, not even a root. ``turns_per_task`` never affects the result.
    """
    survivors = paths.selectExpr(
        "path",
        "costs",
        "conv_id",
        "1L as n_convs",
        *(f"0L as {name}" for name in _SUMS[1:]),
    )
    pass_results, has_hot_nodes = [], True
    while has_hot_nodes:
        merged = survivors.groupBy(_last_node().alias("node")).agg(
            *_merged(), *map(_any_value, ("path", "costs"))
        )
        merged, [total_turns] = stage_with_metrics(
            merged, "survivors", F.sum(F.size("path"))
        )
        turns_per_partition = max(
            (total_turns or 0) // shuffle_partitions(paths.sparkSession), _FEW_TURNS
        )
        merged, has_hot_nodes = _with_floors(
            merged,
            (
                turns_per_task
                if pass_results
                else min(turns_per_task, turns_per_partition)
            ),
        )
        subtree_rows = merged.where("size(path) > floor").withColumn(
            "top", F.expr("path[floor]")
        )
        subtree_nodes = (
            subtree_rows.repartition("top")
            .sortWithinPartitions("top")
            .mapInArrow(_build_subtrees, from_arrow_schema(_PEELED))
        )
        pass_results.append(stage(subtree_nodes, "trie-nodes"))
        deferred = merged.where("size(path) = floor")
        carried_up = (
            pass_results[-1]
            .where("path is not null")
            .withColumn("n_children", F.lit(1).cast("long"))
        )
        survivors = deferred.select(*survivors.columns).union(
            carried_up.select(*survivors.columns)
        )

    root_totals = survivors.groupBy(F.lit(_ROOT).alias("node")).agg(*_merged())
    root_overrides = {
        "depth": "0L",
        "parent_conv_id": "bigint(null)",
        "n_leaves": "greatest(n_leaves, 1)",
    }
    root = stage(
        root_totals.selectExpr(
            *(f"{root_overrides.get(name, name)} as {name}" for name in NODE_COLUMNS)
        ),
        "trie-root",
    )
    parents = reduce(
        DataFrame.union,
        (df.select("node", "conv_id") for df in (root, *pass_results[1:])),
    )
    subtree_nodes = reduce(DataFrame.union, pass_results)
    subtree_roots = (
        subtree_nodes.where("path is not null")
        .drop("parent_conv_id")
        .withColumn("parent", _last_node())
    )
    subtree_roots = lookup_join(
        subtree_roots, parents.toDF("parent", "parent_conv_id"), "parent"
    )
    return root.union(subtree_roots.select(*NODE_COLUMNS)).union(
        subtree_nodes.where("path is null").select(*NODE_COLUMNS)
    )


def compute_terminal_digests(paths: DataFrame) -> DataFrame:
    """Return, for each terminal ``node``, the SHA-256 of the sorted, comma-joined ids of conversations ending there.

    Ids are concatenated in parallel in bounded blocks, so a single task only has to stream them through the hash.
    """
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    blocks = paths.groupBy(
        "node", F.expr(f"conv_id div {_IDS_PER_BLOCK} as block")
    ).agg(ids.alias("ids"))

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hash_node_ids(node: bytes, rows: Iterator[dict]) -> dict:
            hasher = sha256(next(rows)["ids"])
            for row in rows:
                hasher.update(b"," + row["ids"])
            return {"node": node, "ends_sha256": hasher.hexdigest()}

        return _to_record_batches(
            hash_node_ids(*group)
            for group in groupby(_rows(batches), itemgetter("node"))
        )

    sorted_blocks = blocks.repartition("node").sortWithinPartitions("node", "block")
    return sorted_blocks.mapInArrow(hash_partition, "node binary, ends_sha256 string")


def _with_floors(survivors: DataFrame, turns_per_task: int) -> tuple[DataFrame, bool]:
    """Add ``floor``, the depth of the deepest hot node on each path, and report whether any non-root node is hot.

    Hot nodes are detected by sampling conversations weighted by turn count. Every ancestor of a hot node is also hot.
    """
    sample_hash = F.pmod(F.xxhash64("node"), F.lit(turns_per_task))
    prefixes = F.posexplode("path").alias("place", "prefix")
    sampled = survivors.where(
        sample_hash < F.size("path").cast("long") * _CROWDED_SAMPLE
    ).select(prefixes)
    hot_nodes = sampled.groupBy("prefix").count().where(f"count >= {_CROWDED_SAMPLE}")
    if hot_nodes.isEmpty():
        return survivors.withColumn("floor", F.lit(0)), False
    hot_prefixes = lookup_join(
        survivors.select("node", prefixes),
        stage(hot_nodes, "crowded-nodes"),
        "prefix",
        "semi",
    )
    floors = hot_prefixes.groupBy("node").agg(F.expr("max(place) + 1 as floor"))
    return survivors.join(floors, "node", "left").fillna({"floor": 0}), True


def _build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    subtrees = (
        _build_subtree_nodes(rows)
        for _, rows in groupby(_rows(batches), itemgetter("top"))
    )
    return _to_record_batches(chain.from_iterable(subtrees), _PEELED)


def _build_subtree_nodes(survivors: Iterable[dict]) -> Iterator[dict]:
    """Yield the nodes of one subtree, deepest first. Its root carries the remaining path instead of a parent id."""
    rows_by_depth = defaultdict(list)
    for survivor in survivors:
        rows_by_depth[len(survivor["path"])].append(survivor)
    floor, children = survivor["floor"], []
    for depth in range(max(rows_by_depth), floor, -1):
        nodes = {}
        for partial in chain(
            rows_by_depth.pop(depth, ()),
            ({**child, "n_children": 1} for child in children),
        ):
            node = nodes.setdefault(partial["path"][depth - 1], partial)
            if node is not partial:
                node.update({name: node[name] + partial[name] for name in _SUMS})
                node["conv_id"] = min(node["conv_id"], partial["conv_id"])
        for child in children:
            yield {
                **child,
                "parent_conv_id": nodes[child["path"][depth - 1]]["conv_id"],
                "path": None,
                "costs": None,
            }
        for key, node in nodes.items():
            saved_tokens = (
                node["saved_tokens"] + (node["n_convs"] - 1) * node["costs"][depth - 1]
            )
            node.update(
                node=key,
                depth=depth,
                n_leaves=max(node["n_leaves"], 1),
                saved_tokens=saved_tokens,
            )
        children = nodes.values()
    for subtree_root in children:
        yield {
            **subtree_root,
            "path": subtree_root["path"][:floor],
            "costs": subtree_root["costs"][:floor],
        }


def _chain_hashes(digests: pa.Array) -> pa.Array:
    """Compute the id of each node on a path by hashing its parent's id with the digest of its last turn."""

    def hash_child(parent_id: bytes, turn_digest: bytes) -> bytes:
        return blake2b(parent_id + turn_digest, digest_size=16).digest()

    paths = [
        list(accumulate(turn_digests, hash_child, initial=_ROOT))[1:]
        for turn_digests in digests.to_pylist()
    ]
    return pa.array(paths, pa.list_(pa.binary()))


def _last_node() -> Column:
    return F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(_ROOT))


def _merged() -> list[Column]:
    return [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUMS),
    ]


def _any_value(name: str) -> Column:
    return F.first(name).alias(name)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_A_TIME):
            yield from batch.slice(start, _ROWS_AT_A_TIME).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema | None = None
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, _ROWS_AT_A_TIME)
    )
