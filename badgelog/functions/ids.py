"""Identifier expressions: card UIDs, salted hashes and alert ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from badgelog.functions.time import epoch_millis


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def card_uid(uid: Column | str) -> Column:
    """Chip UID bytes as upper-case hex, two digits per byte, no separators."""
    return F.upper(F.hex(_c(uid)))


def salted_sha256(c: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text followed by the salt; NULL stays NULL."""
    return F.sha2(F.concat(_c(c), F.lit(salt)), 256)


def alert_id(scan_time: Column | str, event_id: Column | str, card_id: Column | str) -> Column:
    """``unk_<epoch ms>_<4 base-36 chars>`` for an unknown-card alert.

    The suffix is derived from the card and the event id rather than drawn at
    random, so replays and reruns produce the same id.
    """
    digest = F.md5(F.concat_ws("|", _c(card_id), _c(event_id).cast("string")))
    suffix = F.lower(F.lpad(F.conv(F.substring(digest, 1, 6), 16, 36), 4, "0"))
    suffix = F.substring(suffix, -4, 4)
    return F.concat(F.lit("unk_"), epoch_millis(scan_time).cast("string"), F.lit("_"), suffix)


def hash_columns(df, columns: list[str], salt: str):
    """Replace each named column by its salted SHA-256 (for exports shared outside the site)."""
    for c in columns:
        df = df.withColumn(c, salted_sha256(c, salt))
    return df
