"""tableworks: batch analytics jobs over question-and-answer site dumps, built on Spark DataFrames.

The package turns a catalogue of classic batch patterns (summaries, filters, joins,
data organisation, multi-step jobs and input/output formats) into composable
``DataFrame -> DataFrame`` operators. Every operator is written with Spark's own
column expressions so Catalyst can prune, push down and fuse the work.

Layout:

* ``functions`` - reusable column expressions (tokenising, entity decoding, parsing).
* ``sources`` - declared table schemas, dump ingest, delimited lines, XML records,
  the sharded key-value store layout and record generation.
* ``operators`` - the generic operators (summaries, filters, Bloom filters, joins,
  organisation).
* ``plans`` - the named jobs bound to the site's tables, one function per job taking
  ``(spark, base_dir)``.
* ``streaming`` - incremental versions of the ingest and summary jobs.
"""

__version__ = "0.1.0"
