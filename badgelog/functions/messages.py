"""Texts the terminal shows for each admission outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    # A missing name is printed the way the service's string templates print it.
    return F.coalesce(c, F.lit("null"))


def scan_message(outcome: Column | str = "outcome", name: Column | str = "name",
                 surname: Column | str = "surname") -> Column:
    o = F.col(outcome) if isinstance(outcome, str) else outcome
    n = F.col(name) if isinstance(name, str) else name
    s = F.col(surname) if isinstance(surname, str) else surname
    return (F.when(o == "accepted", F.concat(F.lit("Welcome, "), _text(n)))
            .when(o == "passive", F.concat(F.lit("Access Denied: "), _text(n), F.lit(" "),
                                           _text(s), F.lit(" is marked as PASSIVE")))
            .when(o == "unregistered", F.lit("Access Denied: Unregistered card"))
            .when(o == "missing_field", F.lit("Missing card_id or serial"))
            .when(o == "invalid_value", F.lit("Internal Server Error"))
            .when(o == "malformed", F.lit("Malformed request")))


def punch_message(outcome: str = "outcome", direction: str = "explicit_direction",
                  name: str = "name", surname: str = "surname") -> Column:
    """What an administrator reads after entering a punch by hand."""
    o = F.col(outcome)
    worker = F.concat(_text(F.col(name)), F.lit(" "), _text(F.col(surname)))
    return (F.when(o == "accepted", F.concat(F.lit("Manual "), F.col(direction), F.lit(" log added for "), worker))
            .when(o == "passive", F.concat(F.lit("Cannot log attendance for PASSIVE worker ("), worker,
                                           F.lit("). Activate worker profile first.")))
            .when(o == "missing_field", F.lit("Card ID and Direction (IN/OUT) are required"))
            .when(o == "bad_direction", F.lit("Direction must be IN or OUT"))
            .when(o == "unregistered", F.lit("Unregistered Card ID. Register worker first."))
            .when(o == "invalid_value", F.lit("Failed to insert manual attendance log")))
