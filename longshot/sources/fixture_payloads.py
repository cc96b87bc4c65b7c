"""Landed fixture API payloads: validation and elements.

Each body is parsed once into a VARIANT. A body that is not one complete
JSON value is ``invalid_json``; a non-empty ``errors`` object or array is a
``provider_error``; a body that is not an object with a ``response`` array
is ``no_response``. Elements are read from ``response`` with an explicit
schema (:data:`longshot.schemas.FIXTURE_ELEMENT`); a field that is missing,
JSON null or of another type comes out NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.documents import complete_json
from longshot.schemas import FIXTURE_ELEMENT

PAYLOAD_KEYS = ["league", "year", "fetched_at"]


def parsed(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``doc`` (VARIANT, NULL unless the body is one complete
    JSON value) and ``reason`` (NULL for a loadable payload)."""
    doc = F.col("doc")
    response = F.try_variant_get(doc, "$.response", "array<variant>")
    err_obj = F.try_variant_get(doc, "$.errors", "map<string,variant>")
    err_arr = F.try_variant_get(doc, "$.errors", "array<variant>")
    reason = (F.when(doc.isNull(), F.lit("invalid_json"))
              .when((F.coalesce(F.size(err_obj), F.lit(0)) > 0)
                    | (F.coalesce(F.size(err_arr), F.lit(0)) > 0), F.lit("provider_error"))
              .when(response.isNull(), F.lit("no_response")))
    # Filters stay above an explode; otherwise they would parse the body again
    # for each use of the document.
    return payloads.withColumn("doc", F.explode(F.array(complete_json("body")))).withColumn("reason", reason)


def with_items(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``reason`` and ``items``, the typed elements of the
    ``response`` array."""
    items = F.try_variant_get(F.col("doc"), "$.response", f"array<{FIXTURE_ELEMENT}>")
    # Filters on the items stay above an explode as well.
    return parsed(payloads).withColumn("items", F.explode(F.array(items))).drop("doc")


def rejects(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot be loaded, with the first reason that applies; also
    takes rows of ``with_items``."""
    p = payloads if "reason" in payloads.columns else parsed(payloads)
    return p.where(F.col("reason").isNotNull()).drop("doc", "items")


def elements(payloads: DataFrame, loadable_only: bool = False) -> DataFrame:
    """One typed row per element of each payload's ``response`` array;
    repeated payload rows give repeated rows. Also takes rows of ``with_items``."""
    p = payloads if "items" in payloads.columns else with_items(payloads)
    if loadable_only:
        p = p.where(F.col("reason").isNull())
    e = p.select(*PAYLOAD_KEYS, F.explode("items").alias("e"))
    return e.select(
        *PAYLOAD_KEYS,
        F.col("e.fixture.id").alias("fixture_id"),
        F.col("e.fixture.timestamp").alias("kickoff_epoch"),
        F.col("e.fixture.status.short").alias("status"),
        F.col("e.league.round").alias("round"),
        F.col("e.teams.home.name").alias("home_name"),
        F.col("e.teams.away.name").alias("away_name"),
        F.col("e.goals.home").alias("home_goals"),
        F.col("e.goals.away").alias("away_goals"),
    )
