"""Layout and I/O for fixed-stride shards of token ids. Reading can resume from any slot."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from termbook.llm.support.arrays import binary_array, get_values_and_offsets

LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata for headerless shards: sequences of ``sequence_length`` little-endian ids, each ``token_bytes`` wide."""

    n_sequences: int
    sequence_length: int
    token_bytes: int
    sequences_per_shard: int
    separator: int
    key: str

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    def save(self, folder: str) -> None:
        with whole_file(f"{folder}/{LAYOUT_FILE}") as file:
            file.write(json.dumps(asdict(self), indent=2).encode())

    @classmethod
    def load(cls, folder: str) -> ShardLayout:
        """Load the layout file. It is written last, so a folder without one is incomplete."""
        file_system, path = FileSystem.from_uri(f"{folder}/{LAYOUT_FILE}")
        with file_system.open_input_stream(path) as file:
            return cls(**json.loads(file.read()))


def shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:08d}.bin"


def pack_ids(id_lists: pa.Array, token_bytes: int) -> pa.Array:
    """Serialize each list as little-endian unsigned integers. Null lists are treated as empty; null ids are dropped."""
    ids, offsets = get_values_and_offsets(id_lists)
    if ids.dtype.kind == "f":
        offsets = offsets - np.searchsorted(np.flatnonzero(np.isnan(ids)), offsets)
        ids = ids[~np.isnan(ids)]
    if ids.min(initial=0) < 0 or int(ids.max(initial=0)) >> 8 * token_bytes:
        raise ValueError(f"token ids must be unsigned numbers of {token_bytes} bytes")
    return binary_array(
        ids.astype(f"<u{token_bytes}").view(np.uint8), offsets * token_bytes
    )


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by moving a temporary file into place. Each attempt uses a unique temporary path."""
    file_system, path = FileSystem.from_uri(uri)
    folder, _, name = path.rpartition("/")
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        yield file
    file_system.move(temp_path, path)


def read_sequences(
    folder: str, start_slot: int = 0, batch_size: int = 1024
) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``start_slot``, as matrices of up to ``batch_size`` rows.

    Intended for the trainer and does not require Spark. Resuming costs a single seek.
    """
    layout = ShardLayout.load(folder)
    first_shard, n_skipped = divmod(start_slot, layout.sequences_per_shard)
    for shard_id in range(
        first_shard, layout.n_shards if start_slot < layout.n_sequences else 0
    ):
        file_system, path = FileSystem.from_uri(shard_path(folder, shard_id))
        with file_system.open_input_file(path) as file:
            file.seek(n_skipped * layout.stride if shard_id == first_shard else 0)
            while content := file.read(batch_size * layout.stride):
                yield np.frombuffer(content, f"<u{layout.token_bytes}").reshape(
                    -1, layout.sequence_length
                )
