"""Control-topic commands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpulse.functions.jsonx import parse_json_object
from docpulse.vocabulary import RETRAIN_COMMAND


def decode_control_commands(control: DataFrame, retrain_command: str = RETRAIN_COMMAND) -> DataFrame:
    """The command of each control record and whether it triggers a retrain.

    ``command`` is the ``msg`` field when the value is one JSON object whose ``msg`` is a
    string, else null.  ``action`` is ``retrain`` for exactly ``retrain_command`` (case
    matters, extra fields are allowed), else ``ignore``.
    """
    message = parse_json_object(F.col("value"), ["msg"], "variant")["msg"]
    command = F.when(F.schema_of_variant(message) == "STRING", F.try_variant_get(message, "$", "string"))
    decoded = control.select("msg_offset", "arrived_at", command.alias("command"))
    action = F.when(F.col("command") == retrain_command, F.lit("retrain")).otherwise(F.lit("ignore"))
    return decoded.withColumn("action", action)
