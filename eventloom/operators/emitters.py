"""Which program wrote each payload line, and how well that program's schema covers its payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import body_of, discriminator_hex, event_time, payload_bytes, utc_date
from ..sources.transactions import earliest_per_signature, successful_responses, usable
from .catalog import CatalogEntry, catalog_frame
from .decode import with_decode_errors
from .indexing import payload_matches, with_event_id

# Log lines that open and end a program's call; they span the whole line.
CALL_OPENS = r"^Program ([1-9A-HJ-NP-Za-km-z]+) invoke \[([0-9]{1,9})\]\z"
CALL_ENDS = r"(?s)^Program ([1-9A-HJ-NP-Za-km-z]+) (?:success\z|failed: )"


def emitted_payloads(logs: Column) -> Column:
    """Array of ``struct<log_index, payload, program_id, depth>``, one element per payload line.

    The lines are read in order with the calls open at that point, outermost first. Opening
    a call at some depth ends those as deep or deeper; ending a call ends those inside it.
    """
    def read(line, i):
        return F.struct(i.alias("log_index"), payload_bytes(line).alias("payload"),
                        F.nullif(F.regexp_extract(line, CALL_OPENS, 1), F.lit("")).alias("opens"),
                        F.nullif(F.regexp_extract(line, CALL_OPENS, 2), F.lit("")).cast("int").alias("depth"),
                        F.nullif(F.regexp_extract(line, CALL_ENDS, 1), F.lit("")).alias("ends"))

    steps = F.filter(F.transform(logs, read), lambda s: F.coalesce(
        s["payload"].isNotNull() | s["opens"].isNotNull() | s["ends"].isNotNull(), F.lit(False)))
    start = F.struct(
        F.array().cast("array<struct<program_id:string,depth:int>>").alias("calls"),
        F.array().cast("array<struct<log_index:int,payload:binary,program_id:string,depth:int>>").alias("found"))

    def step(state, s):
        calls, found = state["calls"], state["found"]
        own = F.array_max(F.transform(F.filter(calls, lambda c: c["program_id"] == s["ends"]), lambda c: c["depth"]))
        now = (F.when(s["opens"].isNotNull(), F.concat(
                   F.filter(calls, lambda c: c["depth"] < s["depth"]),
                   F.array(F.struct(s["opens"].alias("program_id"), s["depth"].alias("depth")))))
               .when(s["ends"].isNotNull(), F.filter(calls, lambda c: own.isNull() | (c["depth"] < own)))
               .otherwise(calls))
        running = F.try_element_at(calls, F.lit(-1))
        line = F.struct(s["log_index"].alias("log_index"), s["payload"].alias("payload"),
                        running["program_id"].alias("program_id"), running["depth"].alias("depth"))
        return F.struct(now.alias("calls"), F.when(s["payload"].isNotNull(), F.concat(found, F.array(line)))
                        .otherwise(found).alias("found"))

    return F.aggregate(steps, start, step, lambda state: state["found"])


def payload_emitters(txns: DataFrame) -> DataFrame:
    """``signature, slot, event_date, log_index, program_id, depth, discriminator, body`` per payload line of
    the successful transactions, repeated responses counted once.

    ``program_id`` and ``depth`` are null outside any call, ``discriminator`` and ``body`` for payloads
    under 8 bytes. Payloads are taken out before the shuffle, so whole logs never cross it.
    """
    found = usable(txns).filter(F.col("err").isNull()).withColumn("payloads", emitted_payloads(F.col("logs")))
    once = earliest_per_signature(found, ["signature", "received_at", "slot", "block_time", "payloads"])
    long_enough = F.length("p.payload") >= 8
    day = utc_date(event_time(F.col("block_time"), F.col("received_at")))
    return once.select("signature", "slot", day.alias("event_date"), F.explode("payloads").alias("p")).select(
        "signature", "slot", "event_date", "p.log_index", "p.program_id", "p.depth",
        F.when(long_enough, discriminator_hex(F.col("p.payload"))).alias("discriminator"),
        F.when(long_enough, body_of(F.col("p.payload"))).alias("body"))


def schema_coverage(emitted: DataFrame, entries: list[CatalogEntry]) -> DataFrame:
    """Per emitting program: payload lines that its own schema decodes, that fall back and that it does
    not declare, with their shares; the least covered program first."""
    known = (catalog_frame(emitted.sparkSession, entries).select("program_id", "discriminator").distinct()
             .withColumn("known", F.lit(True)))
    judged = with_decode_errors(emitted.join(known, ["program_id", "discriminator"], "left"), entries)
    counts = judged.select("program_id", "known", F.col("decode_error").isNotNull().alias("failed")).groupBy(
        "program_id").agg(F.count("*").alias("payloads"), F.count_if(F.col("known") & ~F.col("failed")).alias("decoded"),
                          F.count_if(F.col("known") & F.col("failed")).alias("fallback"),
                          F.count_if(F.col("known").isNull()).alias("unknown"))
    kinds = ("decoded", "fallback", "unknown")
    return counts.withColumns({f"{k}_share": F.col(k) / F.col("payloads") for k in kinds}).orderBy("decoded_share")


def misattributed_events(txns: DataFrame, entries: list[CatalogEntry]) -> DataFrame:
    """``id, signature, log_index, event_name, program_id, emitter, verdict`` of the indexed events whose
    program is not the one that wrote their line.

    An event is indexed for every program that declares its discriminator. verdict is unknown outside
    any call, doubled if the writing program has the event as well, else foreign. The writer travels
    with each payload, so events and log lines are never joined.
    """
    named = F.transform(emitted_payloads(F.col("logs")), lambda p: F.struct(
        p["log_index"].alias("log_index"), p["payload"].alias("payload"), p["program_id"].alias("emitter")))
    long_enough = F.filter(named, lambda p: F.length(p["payload"]) >= 8)
    found = successful_responses(txns).withColumn("payloads", long_enough)
    once = earliest_per_signature(found, ["signature", "received_at", "slot", "block_time", "payloads"])
    matches = payload_matches(F.col("payloads"), entries, keep=("emitter",))
    events = with_event_id(once.select("signature", F.posexplode(matches).alias("event_index", "m"))
                           .select("signature", "event_index", "m.*"))
    wrong = events.filter(~F.col("program_id").eqNullSafe(F.col("emitter")))
    declared = (catalog_frame(txns.sparkSession, entries)
                .select(F.col("program_id").alias("emitter"), "discriminator", F.lit(True).alias("declared")).distinct())
    verdict = (F.when(F.col("emitter").isNull(), "unknown").when(F.col("declared"), "doubled").otherwise("foreign"))
    return wrong.join(F.broadcast(declared), ["emitter", "discriminator"], "left").select(
        "id", "signature", "log_index", "event_name", "program_id", "emitter", verdict.alias("verdict"))
