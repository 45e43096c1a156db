"""tidewater: Spark-native jobs that turn stored API responses, fetched pages and
files into tables, and analyse them at scale.

Subpackages:
    sources    readers and writers (tables, CSV, JSON lines, files, HTTP, history)
    functions  column-level helpers (strings, URLs, JSON paths, geo, mail)
    operators  DataFrame -> DataFrame building blocks (records, stats, ML, HTML, chat)
    plans      complete jobs over the project's tables, one function per job
    streaming  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
