"""cpgfill: gap filling for DNA methylation calls, written as Spark DataFrame jobs.

The jobs read per-strand methylation calls, merge the two strands of each CpG site,
align every sample to a list of known sites, mask sites with unreliable coverage and
fill the gaps from the nearest usable neighbours, either by distance-weighted
interpolation or with a per-sample regression model chosen by cross-validation.
"""

__version__ = "0.1.0"
