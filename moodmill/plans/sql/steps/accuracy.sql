(cm00 + cm44) / nullif(cm00 + cm04 + cm40 + cm44, 0) AS accuracy
