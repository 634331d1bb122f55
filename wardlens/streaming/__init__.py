"""Incremental jobs that update results from streams or named deliveries.

Each job processes all available input, then returns its output table. Rerun it with the same
``output_dir`` to process new input; batch boundaries and restarts do not change the result.

Scoring jobs take ``model`` as a callable that returns the model table. It is called only on the first run;
the table is stored alongside the scores, so that all scores come from the same model.
"""
