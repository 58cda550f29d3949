"""DataFrame -> DataFrame operators of the ticket pipeline and its analyses.

Every operator takes column names and times as arguments and touches no
storage; the ``plans`` and ``streaming`` packages decide where data lives.
"""
