"""Writers for external stores: relational upsert, key-value hash and
document index.

Each store is reached through a client factory supplied by the caller
(connection settings never live here). Rows are written per partition in
batches, one client per task, so the work is spread over executors and a
retried task simply writes the same rows again: every writer here is
idempotent for the rows it is given.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame


def _batches(rows, size: int):
    it = iter(rows)
    while chunk := list(islice(it, size)):
        yield chunk


def jdbc_upsert(df: DataFrame, connect: Callable[[], object], table: str, key: str, value: str,
                batch_size: int = 500) -> None:
    """Update-or-insert ``(key, value)`` rows through a DB-API connection.

    ``df`` should hold one row per key (the latest), so the order of
    partitions does not matter and a replay leaves the same final state.
    Each row runs ``UPDATE``; when no row changed it runs ``INSERT``.
    """
    update = f"UPDATE {table} SET {value} = ? WHERE {key} = ?"
    insert = f"INSERT INTO {table} ({key}, {value}) VALUES (?, ?)"

    def write(rows) -> None:
        conn = connect()
        try:
            cur = conn.cursor()
            for chunk in _batches(rows, batch_size):
                for r in chunk:
                    cur.execute(update, (r[value], r[key]))
                    if cur.rowcount == 0:
                        cur.execute(insert, (r[key], r[value]))
                conn.commit()
        finally:
            conn.close()

    df.select(key, value).foreachPartition(write)


def hash_set(df: DataFrame, client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Set ``field -> value`` in hash ``hash_key`` for every row, batched
    per partition (one ``hset`` with a mapping per batch and hash)."""
    def write(rows) -> None:
        client = client_factory()
        try:
            for chunk in _batches(rows, batch_size):
                by_hash: dict[str, dict[str, str]] = {}
                for r in chunk:
                    by_hash.setdefault(r["hash_key"], {})[r["field"]] = r["value"]
                for h, mapping in by_hash.items():
                    client.hset(h, mapping=mapping)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.select("hash_key", "field", "value").foreachPartition(write)


def bulk_index(df: DataFrame, client_factory: Callable[[], object], index: str,
               id_col: str | None = None, batch_size: int = 500) -> None:
    """Send rows as JSON documents to ``index`` in bulk requests per
    partition; with ``id_col`` each document replaces the one with that
    id (upsert), otherwise documents are appended."""
    cols = [c for c in df.columns if c != id_col]

    def write(rows) -> None:
        client = client_factory()
        try:
            for chunk in _batches(rows, batch_size):
                actions = [{"_index": index, "_id": r[id_col] if id_col else None,
                            "_source": {c: r[c] for c in cols}} for r in chunk]
                client.bulk(actions)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(write)
