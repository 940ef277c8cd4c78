"""Named jobs: each reads raw tables from a data folder and returns its result.

Every job has the form ``job(spark, data_dir, out_dir=None)``.  With an output
folder (argument, or the session setting ``marquee.output.dir``) the job also
writes its stage table(s) there.
"""
