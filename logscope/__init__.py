"""logscope: log analytics and incident investigation as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame. Log files (loose
or in zip archives) become one ``logs`` table; failures are grouped by a
masked signature; five-minute windows in which several sources fail together
are ranked; past incidents are retrieved by TF-IDF or embedding similarity;
and the evidence is assembled into prompts, model replies and reports.
"""

__version__ = "0.1.0"
