"""Every job and report, exposed as a function of ``(spark, data_dir)``.

``data_dir`` holds an archive or a warehouse. Stateful jobs replay its loads into a temporary
warehouse and return the stored result. Date-dependent queries also take a ``day``.
"""
