"""Link analysis for large wikis on Apache Spark: from XML dumps to ranked pages."""

__version__ = "0.1.0"
