-- Customer hierarchy with upper-case names and typed stamps.
SELECT CUSTOMER_LVL_ID1, LOCATION_LVL_NM1, LOCATION_LVL_DESC1, CUSTOMER_LVL_ID2, LOCATION_LVL_NM2, LOCATION_LVL_DESC2, CUSTOMER_LVL_ID3, CUSTOMER_LVL_NM3, CUSTOMER_LVL_DESC3, CUSTOMER_LVL_ID4, CUSTOMER_LVL_NM4, CUSTOMER_LVL_DESC4, CUSTOMER_LVL_ID5, CUSTOMER_LVL_NM5, CUSTOMER_LVL_DESC5, CUSTOMER_ID, CUSTOMER_NM, CUSTOMER_DESC, CAST(try_strptime(trim(open_dttm), '%d%b%Y:%H:%M:%S') AS TIMESTAMP) AS OPEN_DTTM, CAST(try_strptime(trim(close_dttm), '%d%b%Y:%H:%M:%S') AS TIMESTAMP) AS CLOSE_DTTM, CAST(try_strptime(trim(modified_dttm), '%d%b%Y:%H:%M:%S') AS TIMESTAMP) AS MODIFIED_DTTM, delete_flg AS DELETE_FLG FROM in_customer
