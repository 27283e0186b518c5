"""Storage layout for training shards, and a reader that does not need Spark.

    <folder>/shard-000000.bin  raw token ids, with sequences concatenated in training order
    <folder>/index             a table with one row per sequence
    <folder>/layout.json       written last, so it doubles as a completion marker

Sequences have a fixed length, so a sequence's slot (its position in training order) determines its file and
offset. A trainer reads the files sequentially and needs only a slot number to resume.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np

from tillwatch.llm.feistel import FeistelPermutation
from tillwatch.llm.tasks import open_file

LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a sequence. `id_type` is the NumPy dtype name of the token ids."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_id: int
    seed: int

    @classmethod
    def load(cls, folder: str) -> Self:
        """Load the layout of a fully written shard folder, given as an absolute path or a URI."""
        with open_file(f"{folder}/{LAYOUT_FILE}") as file:
            return cls(**json.load(file))

    def to_json(self) -> str:
        """Serialise to JSON for the layout file."""
        return json.dumps(asdict(self))

    @property
    def n_sequences(self) -> int:
        """The number of sequences. The last sequence in the token stream is padded with `end_id`."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the token stream to its training slot."""
        return FeistelPermutation(self.n_sequences, self.seed)


def shard_name(shard_index: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard_index:06d}.bin"


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot` without reading earlier ones."""
    layout = ShardLayout.load(folder)
    first_shard, n_skipped = divmod(
        min(first_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with open_file(f"{folder}/{shard_name(shard)}") as file:
            file.seek(n_skipped * layout.stride if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.id_type)
