"""Pack conversations into token prefix trees, storing shared leading turns only once.

A tree is one training sequence. Each node is a turn, and nodes are laid out depth first. A token
keeps its position id from the original conversation, and attends to the earlier tokens of its node
and to its node's `ancestors`. Model outputs for each token therefore match those for the unpacked
conversation. `loss_weights` counts the conversations in which a token is assistant text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.llm.chat_template import parse, render_turn, unescape
from shortlist.llm.ragged import ranges
from shortlist.llm.tasks import SMALL_BATCH_CONF, parse_arrow_schema, safe_text
from shortlist.llm.tokenizer import Encoder, load_encoder
from shortlist.llm.workspace import Workspace, add_running_total
from shortlist.operators.joins import join_on

TREE_SCHEMA = (
    "group long, tree int, input_ids array<int>, position_ids array<int>, loss_weights array<int>, "
    "nodes array<struct<start: int, stop: int, ancestors: array<struct<start: int, stop: int>>>>, "
    "conversations array<struct<conv_id: long, node: int>>"
)
CONVERSATION_SCHEMA = (
    "conv_id long, formatted string, turns array<struct<role: string, text: string>>, "
    "loss_text string, n_tokens long"
)

# Approximate number of characters that delimiters add to a turn.
_DELIMITER_CHARS = 16
_TREES_PER_BATCH = 32
# Spark config for writing and reading tree tables. By default Spark decodes 4,096 rows of a row
# group at once regardless of their size, which for trees takes over a gigabyte per task.
TREE_BATCH_CONF = SMALL_BATCH_CONF | {
    "parquet.block.size": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": str(_TREES_PER_BATCH),
}

Turn = tuple[str | None, str]


def build_chat_trees(
    turns_df: DataFrame,
    max_tokens: int = 8_192,
    group_chars: int = 200_000,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build prefix trees, one per output row, from rows of `conv_id`, `turn`, `role` and `text`.

    Conversations are globally sorted so that shared prefixes are adjacent, then split into groups
    of about `group_chars` characters. A very common prefix is therefore spread across many tasks.
    Each group is packed into trees of at most `max_tokens`; a longer conversation gets its own
    tree and is not truncated. `conversations` records the last node of each conversation.

    Null text is treated as empty, and all roles, including null, are preserved. Turns are ordered
    by `turn`, then role and text, each with nulls last; duplicate rows become duplicate turns. Rows
    with a null `conv_id` form one conversation. Empty input produces no trees. Other columns are
    ignored.
    """
    encoder = load_encoder(turns_df.sparkSession, tokenizer_path)
    schema = parse_arrow_schema(TREE_SCHEMA)
    role = F.make_valid_utf8("role").alias("role")
    turns_df = turns_df.select(F.col("conv_id").cast("long"), "turn", role, safe_text())

    def pack_group(group: pa.Table) -> pa.Table:
        trees = _build_trees(group, encoder.get(), max_tokens)
        group_id = group["group"][0].as_py()
        rows = [
            {"group": group_id, "tree": idx, **tree.row()}
            for idx, tree in enumerate(trees)
        ]
        return pa.Table.from_pylist(rows, schema)

    joined_df = join_on(
        turns_df,
        _assign_groups(turns_df, group_chars),
        ["conv_id"],
        "inner",
        match_nulls=True,
    )
    return joined_df.groupBy("group").applyInArrow(pack_group, TREE_SCHEMA)


def read_conversations(
    trees_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each conversation in `trees_df` from the tokens that its last token attends to.

    Returns its `formatted` text, its `turns`, and the unescaped `loss_text` under the loss mask.
    Evaluate the result with `TREE_BATCH_CONF` applied to bound memory use per task.
    """
    encoder = load_encoder(trees_df.sparkSession, tokenizer_path)
    schema = parse_arrow_schema(CONVERSATION_SCHEMA)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TREES_PER_BATCH):
                chunk = batch.slice(start, _TREES_PER_BATCH).to_struct_array()
                rows = [
                    row
                    for tree in chunk
                    for row in _extract_conversations(tree, encoder.get())
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    projected_df = trees_df.select(
        "input_ids", "loss_weights", "nodes", "conversations"
    )
    return projected_df.mapInArrow(decode_batches, CONVERSATION_SCHEMA)


def _assign_groups(turns_df: DataFrame, group_chars: int) -> DataFrame:
    """Assign each conversation a `group`, shuffling turn hashes and lengths instead of text."""
    turn_key = F.struct(
        F.col("turn").isNull(), "turn", F.xxhash64("role", "text").alias("hash")
    )
    paths_df = turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_key))["hash"].alias("path"),
        F.sum(F.length("text") + _DELIMITER_CHARS).alias("chars"),
    )
    with Workspace(turns_df.sparkSession, "chat-trees") as workspace:
        offsets_df = add_running_total(
            workspace, workspace.table(paths_df), ["path", "conv_id"], "chars", "start"
        )
        groups_df = offsets_df.select(
            "conv_id", F.expr(f"start div {group_chars}").alias("group")
        )
        return workspace.result(groups_df, "chat-groups")


class _Node(NamedTuple):
    """A turn spanning tokens `start` to `stop`, with its preceding turns' spans in `ancestors`."""

    start: int
    stop: int
    ancestors: list[tuple[int, int]]

    def visible(self) -> list[tuple[int, int]]:
        """Return the token spans that a child node attends to, merging adjacent spans."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.stop)]
        return [*self.ancestors, (self.start, self.stop)]


@dataclass
class _Tree:
    """A prefix tree. Conversations are inserted in sorted order, giving a depth-first layout."""

    size: int = 0
    nodes: list[_Node] = field(default_factory=list)
    tokens: list[np.ndarray] = field(default_factory=list)
    uses: list[int] = field(default_factory=list)
    ends: list[tuple[int | None, int]] = field(default_factory=list)
    last_path: list[tuple[Turn, int]] = field(default_factory=list)

    def shared_turns(self, turns: list[Turn]) -> int:
        """Count the leading turns shared with the most recently added conversation."""
        matches = (
            prev_turn == turn for (prev_turn, _), turn in zip(self.last_path, turns)
        )
        return sum(takewhile(bool, matches))

    def add(
        self, conv_id: int | None, turns: list[Turn], tokens: dict[Turn, np.ndarray]
    ) -> None:
        """Add a conversation, creating a node for each turn after the shared prefix."""
        del self.last_path[self.shared_turns(turns) :]
        for turn in turns[len(self.last_path) :]:
            ancestors = (
                self.nodes[self.last_path[-1][1]].visible() if self.last_path else []
            )
            self.last_path.append((turn, len(self.nodes)))
            self.nodes.append(
                _Node(self.size, self.size + len(tokens[turn]), ancestors)
            )
            self.tokens.append(tokens[turn])
            self.uses.append(0)
            self.size += len(tokens[turn])
        for _, node_idx in self.last_path:
            self.uses[node_idx] += 1
        self.ends.append((conv_id, self.last_path[-1][1]))

    def row(self) -> dict:
        """Return the tree as a dict of output column values."""
        ids, loss_mask = np.concatenate(self.tokens).T
        lengths = np.array([node.stop - node.start for node in self.nodes])
        prefix_lengths = [
            sum(stop - start for start, stop in node.ancestors) for node in self.nodes
        ]
        return {
            "input_ids": ids.astype(np.int32),
            "position_ids": ranges(np.array(prefix_lengths), lengths).astype(np.int32),
            "loss_weights": (loss_mask * np.repeat(self.uses, lengths)).astype(
                np.int32
            ),
            "nodes": self.nodes,
            "conversations": self.ends,
        }


def _build_trees(group: pa.Table, encoder: Encoder, max_tokens: int) -> Iterator[_Tree]:
    ordered = group.sort_by(
        [(name, "ascending") for name in ("conv_id", "turn", "role", "text")]
    )
    conversations: dict[int | None, list[Turn]] = {}
    for conv_id, *turn in zip(
        *(ordered[name].to_pylist() for name in ("conv_id", "role", "text"))
    ):
        conversations.setdefault(conv_id, []).append(tuple(turn))
    tokens = _tokenise(
        list({turn for turns in conversations.values() for turn in turns}), encoder
    )

    def sort_key(conv_id: int | None) -> list[tuple]:
        return [
            (role is None, role or "", text) for role, text in conversations[conv_id]
        ]

    tree = _Tree()
    for conv_id in sorted(conversations, key=sort_key):
        turns = conversations[conv_id]
        n_new_tokens = sum(
            len(tokens[turn]) for turn in turns[tree.shared_turns(turns) :]
        )
        if tree.size and n_new_tokens and tree.size + n_new_tokens > max_tokens:
            yield tree
            tree = _Tree()
        tree.add(conv_id, turns, tokens)
    yield tree


def _tokenise(turns: list[Turn], encoder: Encoder) -> dict[Turn, np.ndarray]:
    """Map each turn to an array of (token id, loss mask) rows.

    Delimiters and bodies are encoded separately, so no token crosses a loss mask boundary.
    """
    ids, offsets = encoder.encode(
        pa.array([part for turn in turns for part in render_turn(*turn)])
    )
    part_mask = [
        flag for role, _ in turns for flag in (False, role == "assistant", False)
    ]
    rows = np.stack([ids, np.repeat(part_mask, np.diff(offsets))], axis=1)
    return dict(zip(turns, np.split(rows, offsets[3:-1:3])))


def _extract_conversations(tree: pa.StructScalar, encoder: Encoder) -> Iterator[dict]:
    ids, weights = (
        tree[name].values.to_numpy() for name in ("input_ids", "loss_weights")
    )
    nodes = tree["nodes"].as_py()
    for conversation in tree["conversations"].as_py():
        last_node = nodes[conversation["node"]]
        spans = [*last_node["ancestors"], last_node]
        token_idx = np.concatenate(
            [np.arange(span["start"], span["stop"]) for span in spans]
        )
        formatted = encoder.decode(ids[token_idx])
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": list(parse(formatted)),
            "loss_text": unescape(
                encoder.decode(ids[token_idx[weights[token_idx] > 0]])
            ),
            "n_tokens": len(token_idx),
        }
