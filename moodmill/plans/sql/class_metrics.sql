WITH ${test_posts},
${classified}
SELECT batch_no, classifier, ${confusion}, ${metrics} FROM tested GROUP BY batch_no, classifier
