"""Ready-to-run jobs for one deployment: two MySQL servers and an Oracle server.

Each job is a function ``(spark, data_dir)`` that returns a DataFrame and shows how the library's
components fit together. Jobs that write output also take a ``work_dir``. When rerun with the same
``work_dir``, a streaming job resumes and a batch job publishes a new version of its output.
"""
