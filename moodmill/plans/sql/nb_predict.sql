WITH ${test_posts},
${classified}
SELECT row_id, label, score_0, score_4, margin, prediction FROM scored WHERE classifier = 'NB'
