-- One row per metric value that is neither null nor NaN.
SELECT * FROM ${clean:$rows} UNPIVOT (value FOR metric IN (<<@>>))
