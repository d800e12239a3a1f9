WITH ${test_posts},
${classified}
SELECT row_id, classifier, label, margin, prediction FROM scored WHERE classifier != 'NB'
