"""Every version of a guest's details, with the time it held."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.running import last_known_before, sum_before, with_blocks
from stayledger.operators.profiles import OK
from stayledger.sources.schemas import PERSON_COLUMNS


def guest_versions(guest: DataFrame, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per guest and version of the eight person columns.

    ``outcomes`` are those of :func:`~stayledger.operators.profiles.apply_profile_changes`
    for ``requests`` on the table ``guest``. Version 1 is the stored record
    (no ``valid_from``) or the inserted one. Each accepted patch that changes a
    value starts the next version; NULL in a patch means keep. ``valid_to`` is
    the start of the next version, NULL for the current one.
    """
    accepted = (outcomes.where((F.col("status") == OK) & F.col("guest_id").isNotNull()).select("seq", "action", "guest_id")
                .join(requests.select("seq", "ts", *PERSON_COLUMNS), "seq"))
    inserted = accepted.where("action = 'insert_guest'").select("guest_id", *PERSON_COLUMNS, F.col("ts").alias("valid_from"))
    first = guest.select("guest_id", *PERSON_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from")).unionByName(inserted)

    patches = accepted.where("action = 'patch_guest'").select("seq", "ts", "guest_id", *PERSON_COLUMNS)
    patched = last_known_before(with_blocks(patches, "seq"), "guest_id", "seq", PERSON_COLUMNS, first)
    differs = reduce(lambda a, b: a | b, (F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_was_{c}")) for c in PERSON_COLUMNS))
    changes = patched.where(differs).select("guest_id", "seq", "_block", F.col("ts").alias("valid_from"), F.lit(1).alias("_one"),
                                            *(F.coalesce(c, f"_was_{c}").alias(c) for c in PERSON_COLUMNS)).checkpoint()
    later = sum_before(changes, ["guest_id"], "seq", "_one", "_earlier").withColumn("version", F.col("_earlier") + 2)
    columns = ["guest_id", F.col("version").cast("bigint").alias("version"), *PERSON_COLUMNS, "valid_from"]
    versions = first.withColumn("version", F.lit(1)).select(columns).unionByName(later.select(columns))
    ends = later.select("guest_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(ends, ["guest_id", "version"], "left")
