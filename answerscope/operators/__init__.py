"""DataFrame -> DataFrame steps shared by the jobs in ``answerscope.plans``."""
