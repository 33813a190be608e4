"""parley: chatbot conversation analytics on Apache Spark.

Raw virtual-agent logs (sink files or a message topic) become typed log rows,
one analytics record per session and an ordered transcript per session, in
batch and in Structured Streaming, with quarantine of malformed lines,
backfills, table maintenance and CSV export/compaction.
"""

__version__ = "0.1.0"
