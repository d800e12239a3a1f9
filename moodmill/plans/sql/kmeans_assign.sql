WITH ${test_posts},
${assigned}
SELECT row_id, batch_no, cluster, sq_distance FROM assigned
