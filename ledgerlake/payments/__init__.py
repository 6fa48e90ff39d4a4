"""The payments domain: raw batches -> event log -> current state -> settlement reports and audits.

Terms used throughout:

* raw events: every delivered row, repeats and NULL keys included (``sources.payments``);
* event log: one row per ``event_id``, its first delivery (smallest ``dt``, then ``ingested_at``),
  rows with a NULL ``event_id`` or ``transaction_id`` rejected, ``event_timestamp`` parsed to UTC;
* current state: one row per ``transaction_id``, copied from its event with the greatest ``dt``,
  then event time (NULL lowest), then ``event_id``.
"""
