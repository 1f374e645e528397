"""Multi-step jobs that write tables. Each is safe to rerun, including after an interruption.

A job writes to a folder named after it under ``output_dir``. Without an ``output_dir``, it does
a trial run in a scratch folder that is kept until the application exits.
"""
