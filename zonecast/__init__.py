"""zonecast: zone learning, demand reports and live enrichment for ride-pickup events on Spark.

The package is a set of DataFrame -> DataFrame operators shared by batch jobs and
Structured Streaming queries:

* ``sources``   - readers and writers: typed pickup tables, CSV export lines, topic folders.
* ``functions`` - column expressions: strict line parsing, JSON codecs, calendar parts, grid cells.
* ``operators`` - zone assignment, centre updates, k-means fitting, reports and data-quality checks.
* ``streaming`` - the enrichment stream and the running state behind the live map.
* ``plans``     - end-to-end queries over a folder of tables, each taking ``(spark, folder)``.
* ``cli``       - ``python -m zonecast <query> <folder> <output>`` runs one query.
"""

__version__ = "0.1.0"
