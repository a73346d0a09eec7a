"""Structured Streaming versions of the loading, insert, filter, join and count jobs.

Every job reads its input with ``readStream`` and an explicit schema, keeps its progress in a
checkpoint folder, and writes so that a replayed micro-batch cannot add rows twice:

* stateless jobs and the tagged join use Spark's file sink, whose commit log makes output exactly-once;
* inserts into layouts write each micro-batch and its record under the batch's id; a batch that runs
  again takes the place of its first run;
* the tagged join and the zone counts keep what they need of earlier input in Spark's state store.

Stopping a job and starting it again with the same checkpoint continues where it stopped.
"""
