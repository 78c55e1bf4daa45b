"""DataFrame -> DataFrame steps of the pipeline.

``facts`` (per-line cleaning), ``accounts`` (pivots), ``inference`` (typing),
``profile`` (coverage and audits), ``xbrl`` (the filing parse and id
resolution), ``taxonomy`` (schema links and taxonomy lists), ``ingest``
(publication and storage bookkeeping) and ``validate`` (rule checks).
"""
