"""Format conversations as prefix trees, so that shared leading turns are stored and computed once.

Sorting conversations by their turn hashes gives the leaves of their prefix tree in depth-first order. A tree is
serialized in that order: each conversation adds only the turns it does not share with an earlier one. Every token
keeps its position within its own conversation, and every turn lists the token intervals of its ancestors. A turn
may attend only to itself and those intervals.

First turns are skewed: a third of all conversations may share one, and that tree would not fit in a task or a
training step. Conversations are therefore ranked with a distributed sort and split into trees of bounded size, which
keeps the longest shared prefixes together. Identical conversations are deduplicated before the trees are built.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from branchtally.llm import arrays
from branchtally.llm.chat_template import ChatTemplate
from branchtally.llm.corpus import id_order, text_or_empty
from branchtally.llm.tokens import SharedTokenizer
from branchtally.operators.lookup import lookup
from branchtally.operators.ranking import number_rows
from branchtally.sources.scratch import (
    Scratch,
    materialize,
    eager_shuffle_cleanup,
    temporary_results,
)

_INTERVAL = [("start", pa.int32()), ("end", pa.int32())]
_NODE = pa.struct(
    [*_INTERVAL, ("parent", pa.int32()), ("ancestors", pa.list_(pa.struct(_INTERVAL)))]
)
_TREES = pa.schema(
    {
        "tree_id": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(_NODE),
        "leaves": pa.list_(pa.struct([("path_id", pa.string()), ("node", pa.int32())])),
    }
)
_PATHS = pa.schema(
    {
        "path_id": pa.string(),
        "tree_id": pa.string(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
        "loss_text": pa.string(),
    }
)
_TREES_PER_BATCH = 64


@dataclass(frozen=True)
class ChatFormat:
    """Formatting options: template, tokenizer file, roles to train on, and maximum distinct conversations per tree.

    Decoding requires a lossless tokenizer, such as a byte-level one.
    """

    template: ChatTemplate = ChatTemplate()
    vocabulary: str | None = None
    loss_roles: tuple[str, ...] = ("assistant",)
    conversations_per_tree: int = 32


@dataclass(frozen=True)
class ChatForest:
    """Conversations formatted as prefix trees.

    ``trees`` has one training example per row: ``tree_id``; per-token ``input_ids``, ``position_ids`` and
    ``loss_mask``; the turns as ``nodes`` in depth-first order, each with its token interval, its ``parent`` and the
    intervals of its ``ancestors``; and ``leaves``, the final node of each ``path_id``. ``members`` maps each
    ``conv_id`` to its ``path_id``.
    """

    trees: DataFrame
    members: DataFrame
    format: ChatFormat

    def read_back(self) -> DataFrame:
        """Decode each distinct conversation from the tokens that its last turn attends to.

        Returns one row per ``path_id`` with its ``tree_id``, the ``formatted`` text, the parsed ``turns``, and the
        unescaped ``loss_text`` selected by the loss mask.
        """
        tokenizer = SharedTokenizer(self.trees.sparkSession, self.format.vocabulary)
        return self.trees.mapInArrow(
            partial(_read_trees, tokenizer, self.format.template),
            from_arrow_schema(_PATHS),
        )

    def per_conversation(self, paths: DataFrame) -> DataFrame:
        """Expand a DataFrame with one row per ``path_id`` to one row per ``conv_id``."""
        return lookup(
            self.members,
            materialize(paths, "chat-paths"),
            "path_id",
            spread_by="conv_id",
        ).drop("path_id")


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> ChatForest:
    """Build prefix trees from rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Every row is a turn, including duplicates. Rows are ordered by ``turn`` (nulls last), then by role and text. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. As with documents, each
    conversation must fit in memory. The loss mask covers the texts of the ``loss_roles``, excluding template markers.
    """
    turn = F.struct(
        id_order("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_turns = F.transform(
        F.sort_array(F.collect_list(turn)),
        lambda row: F.struct(row["role"], row["text"]),
    )
    sorted_turns = sorted_turns.cast("array<struct<role: string, text: string>>")
    conversations = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    turn_hashes = F.transform("turns", lambda x: F.xxhash64(x))
    conversations = conversations.withColumns(
        {"path": turn_hashes, "path_id": F.sha2(F.to_json("turns"), 256)}
    )
    with Scratch() as scratch, eager_shuffle_cleanup(turns.sparkSession):
        conversations = scratch.store(conversations, "chats", "zstd").withColumn(
            "opening", F.col("path")[0]
        )
        parts = _assign_overflow_parts(
            conversations, chat_format.conversations_per_tree, scratch
        )
        leaves = F.sort_array(
            F.collect_set(F.struct("path", "path_id", "turns"))
        ).alias("conversations")
        groups = (
            lookup(conversations, parts, "path_id", spread_by="conv_id")
            .groupBy("opening", "part")
            .agg(leaves)
        )
        build_fn = partial(
            _build_trees,
            SharedTokenizer(turns.sparkSession, chat_format.vocabulary),
            chat_format,
        )
        trees = materialize(
            groups.mapInArrow(build_fn, from_arrow_schema(_TREES)), "chat-trees", "zstd"
        )
        return ChatForest(
            trees,
            materialize(conversations.select("conv_id", "path_id"), "chat-members"),
            chat_format,
        )


def _assign_overflow_parts(
    conversations: DataFrame, max_per_tree: int, scratch: Scratch
) -> DataFrame:
    """Assign a ``part``, in depth-first order, to each ``path_id`` that overflows its opening turn's first tree."""
    paths = conversations.select("opening", "path", "path_id").distinct()
    with temporary_results():
        ranked = number_rows(paths, "place", ["path", "path_id"], by=["opening"])
        parts = ranked.selectExpr("path_id", f"(place - 1) DIV {max_per_tree} AS part")
        return scratch.store(parts.where("part > 0"), "tree-parts")


class _PrefixTree:
    """A trie of turns, built from conversations in depth-first order. Turns are merged by content, not by hash."""

    def __init__(self, conversations: list[dict]):
        node_ids: dict[tuple[int | None, str, str], int] = {}
        self.leaves = []
        for conversation in conversations:
            node = None
            for turn in conversation["turns"]:
                node = node_ids.setdefault(
                    (node, turn["role"], turn["text"]), len(node_ids)
                )
            self.leaves.append({"path_id": conversation["path_id"], "node": node})
        self.turns = list(node_ids)

    def as_row(
        self, token_ids: np.ndarray, offsets: np.ndarray, loss_roles: tuple[str, ...]
    ) -> dict:
        """Build a training example from the token ids and ``offsets`` of each turn's header, body and footer."""
        nodes, start_positions = [], []
        for (parent, _, _), start, end in zip(
            self.turns, offsets[:-1:3].tolist(), offsets[3::3].tolist()
        ):
            ancestors = [] if parent is None else _visible_intervals(nodes[parent])
            nodes.append(
                {"start": start, "end": end, "parent": parent, "ancestors": ancestors}
            )
            start_positions.append(
                sum(interval["end"] - interval["start"] for interval in ancestors)
            )
        segment_mask = [
            flag
            for _, role, _ in self.turns
            for flag in (False, role in loss_roles, False)
        ]
        return {
            "tree_id": self.leaves[0]["path_id"],
            "input_ids": token_ids.astype(np.int32),
            "position_ids": arrays.concat_ranges(
                np.array(start_positions), np.diff(offsets[::3])
            ).astype(np.int32),
            "loss_mask": np.repeat(segment_mask, np.diff(offsets)),
            "nodes": nodes,
            "leaves": self.leaves,
        }


def _visible_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _build_trees(
    tokenizer: SharedTokenizer,
    chat_format: ChatFormat,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tree_iter = (
        _PrefixTree(group.as_py())
        for batch in batches
        for group in batch["conversations"]
    )
    while trees := list(islice(tree_iter, _TREES_PER_BATCH)):
        turns = [
            chat_format.template.render(role, text)
            for tree in trees
            for _, role, text in tree.turns
        ]
        ids, offsets = tokenizer.encoder().encode(
            pa.array([part for turn in turns for part in turn], pa.string())
        )
        rows = []
        for tree in trees:
            bounds = offsets[: 3 * len(tree.turns) + 1]
            offsets = offsets[3 * len(tree.turns) :]
            rows.append(
                tree.as_row(
                    ids[bounds[0] : bounds[-1]],
                    bounds - bounds[0],
                    chat_format.loss_roles,
                )
            )
        yield pa.RecordBatch.from_pylist(rows, _TREES)


def _read_trees(
    tokenizer: SharedTokenizer,
    template: ChatTemplate,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def decode(ids: np.ndarray) -> str:
        return tokenizer.encoder().tokenizer.decode(
            ids.tolist(), skip_special_tokens=False
        )

    def decode_paths(tree: pa.StructScalar) -> Iterator[dict]:
        ids, mask = (
            tree[name].values.to_numpy(zero_copy_only=False)
            for name in ("input_ids", "loss_mask")
        )
        for leaf in tree["leaves"].as_py():
            intervals = _visible_intervals(tree["nodes"][leaf["node"]].as_py())
            indices = np.concatenate(
                [
                    np.arange(interval["start"], interval["end"])
                    for interval in intervals
                ]
            )
            formatted = decode(ids[indices])
            yield {
                "path_id": leaf["path_id"],
                "tree_id": tree["tree_id"].as_py(),
                "formatted": formatted,
                "turns": template.parse(formatted),
                "loss_text": template.unescape(decode(ids[indices[mask[indices]]])),
            }

    path_iter = (
        path
        for batch in batches
        for tree in batch.to_struct_array()
        for path in decode_paths(tree)
    )
    while paths := list(islice(path_iter, _TREES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(paths, _PATHS)
