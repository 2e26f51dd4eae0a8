"""The registry kept current from the change feed as a stream.

Each micro-batch adds its commands to the stored ones and decides all commands of
the cards that it names anew, with the set-based command rules.  Evaluation is by
arrival order, not by the order in which the stream saw the commands, so a late
command still gives the batch answer.  Only changed registry rows and outcomes are
written.  A micro-batch's registry rows come last: once they are complete, they
and all before them are the next version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from badgelog import schemas
from badgelog.functions.text import clean
from badgelog.operators import registry as reg
from badgelog.sources.tables import Tables, read_stream
from badgelog.streaming.common import read_log, run_folder, run_to_end, start, write_version

OUTCOME_SCHEMA = "event_id long, op string, card_id string, outcome string"


def _card() -> Column:
    return F.coalesce(clean("card_id"), F.lit("")).alias("_card")
