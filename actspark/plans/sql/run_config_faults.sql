-- First fault of each requested training run, in rule order; null when valid.
SELECT run_id, fault, fault IS NULL AS valid FROM (
  SELECT run_id,
    CASE WHEN model IS NULL OR model NOT IN ('tree', 'forest') THEN 'unknown_model'
         WHEN criterion IS NULL OR criterion NOT IN ('entropy', 'gini') THEN 'unknown_criterion'
         WHEN max_depth < 1 THEN 'bad_depth'
         WHEN min_samples_split < 2 THEN 'bad_split'
         WHEN model = 'forest' AND (n_estimators IS NULL OR n_estimators < 1) THEN 'bad_trees'
         WHEN window_size < 2 OR window_offset < 0 THEN 'bad_window'
         WHEN test_size <= 0 OR test_size >= 1 THEN 'bad_test_size'
         WHEN augment AND (n_copies IS NULL OR jitter_sigma IS NULL OR scaling_sigma IS NULL OR warp_sigma IS NULL)
           THEN 'missing_augmentation'
    END AS fault
  FROM run_configs
)
