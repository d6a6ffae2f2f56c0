"""eventloom: Spark jobs that index program events from blockchain transaction logs.

Transactions (archived responses or live log notifications) are scanned for
base64 event payloads, matched to the event catalog built from the programs'
IDL schemas, numbered, given deterministic ids, decoded, stored once in a
day-partitioned table and routed to per-event topics. Batch and streaming
share one transform; every step is a DataFrame operation.
"""

__version__ = "0.1.0"
