"""Multi-step pipelines that persist their results.

Each takes `(spark, data_dir, output_dir=None)`, never modifies its inputs, and is safe to rerun
after an interruption. Tables are written to `<output_dir>/<domain>/<table>`, or to a scratch
directory if no output directory is given.
"""
