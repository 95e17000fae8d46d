"""terrastat: census and territorial indicators as Spark DataFrame jobs.

The package turns statistical-office extracts (census tables, age-sex
exports, school microdata and map layers) into territorial indicators:
intercensal growth, urbanisation, regional shares, age-sex structures,
school infrastructure indicators, geocoded registers and density classes.

Layout:

* ``functions``  column expressions (text cleaning, formatting, calendars, bins)
* ``sources``    readers and writers (extract tables, framed exports, stores)
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      the jobs themselves, one function per published result
* ``streaming``  incremental versions of the ingest and upsert jobs
"""

__version__ = "0.1.0"
