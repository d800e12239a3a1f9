${terms},
widths AS (SELECT 18 AS bits),
${cells}
