${accuracy},
coalesce(cm00 / nullif(cm00 + cm04, 0), 0) AS recall_0,
coalesce(cm44 / nullif(cm44 + cm40, 0), 0) AS recall_4,
coalesce(cm00 / nullif(cm00 + cm40, 0), 0) AS precision_0,
coalesce(cm44 / nullif(cm44 + cm04, 0), 0) AS precision_4,
2 * precision_0 * recall_0 / nullif(precision_0 + recall_0, 0) AS f1_0,
2 * precision_4 * recall_4 / nullif(precision_4 + recall_4, 0) AS f1_4
