"""Worker status rules and the labels the panel derives from them.

The service uses several different notions of "active"; each has its own
predicate here so that imported data with odd statuses is classified exactly:

============  ======  ======  ======  =================  ========  ===========
predicate     NULL    ACTIVE  active  PASSIVE / passive  INACTIVE  "", other
============  ======  ======  ======  =================  ========  ===========
device scan   yes     yes     yes     no                 no        yes
manual punch  yes     yes     yes     no                 yes       yes
in total      yes     yes     no      no                 no        no
in passive    no      no      no      yes                no        no
can be here   yes     yes     yes     no                 no        no
============  ======  ======  ======  =================  ========  ===========
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_or_active(c: Column | str = "status") -> Column:
    """A missing status reads as ACTIVE."""
    return F.coalesce(_c(c), F.lit("ACTIVE"))


def status_key(c: Column | str = "status") -> Column:
    """Upper-cased status with NULL read as ACTIVE; used by filters and gates."""
    return F.upper(status_or_active(c))


def normal_status(c: Column | str = "status") -> Column:
    """Status as the registry stores it: PASSIVE in any case stays, all else is ACTIVE."""
    return F.when(F.upper(_c(c)) == "PASSIVE", F.lit("PASSIVE")).otherwise(F.lit("ACTIVE"))


def device_admitted(c: Column | str = "status") -> Column:
    return ~status_key(c).isin("PASSIVE", "INACTIVE")


def punch_admitted(c: Column | str = "status") -> Column:
    return F.coalesce(F.upper(_c(c)) != "PASSIVE", F.lit(True))


def in_total(c: Column | str = "status") -> Column:
    return F.coalesce(_c(c) == "ACTIVE", F.lit(True))


def in_passive(c: Column | str = "status") -> Column:
    return F.coalesce(F.upper(_c(c)) == "PASSIVE", F.lit(False))


def can_be_present(c: Column | str = "status") -> Column:
    return status_key(c) == "ACTIVE"


def status_label(c: Column | str = "status") -> Column:
    return F.when(status_key(c) == "PASSIVE", F.lit("PASSIVE (Disabled)")).otherwise(F.lit("ACTIVE"))


def presence_label(direction: Column | str = "last_direction") -> Column:
    d = _c(direction)
    return (F.when(d.isNull() | (d == ""), F.lit("No Activity"))
            .when(F.upper(d) == "IN", F.lit("PRESENT (IN)"))
            .otherwise(F.lit("OUT")))


def initial(name: Column | str = "name") -> Column:
    n = _c(name)
    return F.when(n.isNull() | (n == ""), F.lit("?")).otherwise(F.upper(F.substring(n, 1, 1)))


def worker_label(name: Column | str, surname: Column | str, fallback: str = "Unregistered") -> Column:
    """``name surname`` for a named worker, else the fallback text."""
    n, s = _c(name), _c(surname)
    return (F.when(n.isNotNull() & (n != ""), F.concat(n, F.lit(" "), F.coalesce(s, F.lit(""))))
            .otherwise(F.lit(fallback)))


def badge(direction: Column | str = "direction") -> Column:
    d = _c(direction)
    return F.when(d.isNull() | (d == ""), F.lit("SCAN")).otherwise(d)
