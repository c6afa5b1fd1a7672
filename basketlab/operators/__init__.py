"""DataFrame -> DataFrame building blocks.

* ``stages``      -- raw -> clean -> enriched -> modelling lines
* ``reports``     -- grouped counts, reorder rates, ranked lists
* ``profiling``   -- summaries, frequencies, quantiles, outliers, histograms, correlations
* ``sampling``    -- keyed samples, splits, class balancing, permutations, class weights
* ``baskets``     -- order baskets, frequent itemsets and rules
* ``features``    -- category index, one-hot codes, row normalisation
* ``evaluation``  -- ROC curve, AUC, class-weighted metrics
* ``models``      -- classifier pipelines, tuning, explanation, exact logistic fit
* ``stats``       -- chi-square tests and selection
* ``validation``  -- data rules counted in one pass
* ``cumulative``  -- running sums in a global order, range by range
* ``joins``       -- joins with a small side behind a proven size bound
"""
