"""Structured Streaming jobs over incoming journal rows.

Journal rows can arrive months late and must still be processed, so no job drops rows behind a
watermark. State that grows with journal volume is stored in Parquet tables under the job's folder.
Spark's state store holds only small aggregates bounded by master data or the calendar.
"""
