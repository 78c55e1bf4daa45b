"""ledgerflow: company annual-report (XBRL) processing as Spark DataFrame jobs.

Subpackages: ``functions`` (Column -> Column transforms), ``operators``
(DataFrame -> DataFrame steps), ``sources`` (readers, writers and the
document fetcher), ``streaming`` (incremental jobs) and ``plans`` (jobs that
bind operators to the stored tables).
"""
