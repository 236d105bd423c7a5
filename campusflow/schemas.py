"""Declared schemas of the feed, the parsed events and the raw warehouse tables.

Schemas are Spark DDL strings.  Nothing is inferred: every data set has one declared schema, so a malformed value becomes
a typed null instead of changing a column's type.
"""

from __future__ import annotations

ENVELOPE = (
    "value binary, topic string, partition int, offset bigint, timestamp timestamp")

# The typed 19-field LMS activity record (raw activity table).
LMS_EVENT = (
    "eventname string, component string, action string, target string, objecttable string, "
    "objectid bigint, crud string, edulevel bigint, contextid bigint, contextlevel bigint, "
    "contextinstanceid bigint, userid bigint, courseid bigint, relateduserid bigint, "
    "anonymous boolean, other struct<username:string,sessionid:string>, "
    "timecreated timestamp, host string, extra string")

_CARD = (
    "struct<amount_authorized:bigint, authorization_code:string, brand:string, "
    "checks:struct<address_line1_check:string, address_postal_code_check:string, cvc_check:string>, "
    "country:string, exp_month:bigint, exp_year:bigint, "
    "extended_authorization:struct<status:string>, fingerprint:string, funding:string, "
    "incremental_authorization:struct<status:string>, installments:string, last4:string, "
    "mandate:string, multicapture:struct<status:string>, network:string, "
    "network_token:struct<used:boolean>, network_transaction_id:string, "
    "overcapture:struct<maximum_amount_capturable:bigint, status:string>, "
    "regulated_status:string, three_d_secure:string, wallet:string>")

_CHARGE = (
    "struct<id:string, object:string, amount:bigint, amount_captured:bigint, "
    "amount_refunded:bigint, application:string, application_fee:string, "
    "application_fee_amount:bigint, balance_transaction:string, "
    "billing_details:struct<address:struct<city:string, country:string, line1:string, "
    "line2:string, postal_code:string, state:string>, email:string, name:string, "
    "phone:string, tax_id:string>, calculated_statement_descriptor:string, captured:boolean, "
    "created:bigint, currency:string, customer:string, description:string, destination:string, "
    "dispute:string, disputed:boolean, failure_balance_transaction:string, failure_code:string, "
    "failure_message:string, fraud_details:string, livemode:boolean, "
    "metadata:struct<itemid:string, userid:string, username:string, firstname:string, "
    "lastname:string, component:string, paymentarea:string>, on_behalf_of:string, "
    "order:string, outcome:struct<advice_code:string, network_advice_code:string, "
    "network_decline_code:string, network_status:string, reason:string, risk_level:string, "
    "risk_score:bigint, seller_message:string, type:string>, paid:boolean, "
    "payment_intent:string, payment_method:string, "
    f"payment_method_details:struct<card:{_CARD}, type:string>, "
    "presentment_details:struct<presentment_amount:bigint, presentment_currency:string>, "
    "radar_options:string, receipt_email:string, receipt_number:string, receipt_url:string, "
    "refunded:boolean, review:string, shipping:string, source:string, source_transfer:string, "
    "statement_descriptor:string, statement_descriptor_suffix:string, status:string, "
    "transfer_data:string, transfer_group:string>")

# Wire form of a payment event (``type`` is the processor's event name).
PAYMENT_WIRE = (
    "id string, object string, api_version string, created bigint, "
    f"data struct<object:{_CHARGE}>, livemode boolean, pending_webhooks bigint, "
    "request struct<id:string, idempotency_key:string>, type string, eventname string")

DEAD_LETTER = (
    "partition int, offset bigint, reason string, body string, original binary, "
    "timestamp timestamp")

# Declared columns of the five LMS reference tables in the raw layer.  Credentials
# (user password and secret, enrolment key) are declared but never copied.
RAW_USER = (
    "id bigint, auth string, confirmed boolean, policyagreed boolean, deleted boolean, "
    "suspended boolean, mnethostid bigint, username string, password string, idnumber string, "
    "firstname string, lastname string, email string, emailstop boolean, phone1 string, "
    "phone2 string, institution string, department string, address string, city string, "
    "country string, lang string, calendartype string, theme string, timezone string, "
    "firstaccess bigint, lastaccess bigint, lastlogin bigint, currentlogin bigint, "
    "lastip string, secret string, picture bigint, description string, "
    "descriptionformat bigint, mailformat boolean, maildigest boolean, maildisplay bigint, "
    "autosubscribe boolean, trackforums boolean, timecreated bigint, timemodified bigint, "
    "trustbitmask bigint, imagealt string, lastnamephonetic string, firstnamephonetic string, "
    "middlename string, alternatename string, moodlenetprofile string")

RAW_COURSE = (
    "id bigint, category bigint, sortorder bigint, fullname string, shortname string, "
    "idnumber string, summary string, summaryformat bigint, format string, showgrades bigint, "
    "newsitems bigint, startdate bigint, enddate bigint, relativedatesmode boolean, "
    "marker bigint, maxbytes bigint, legacyfiles bigint, showreports bigint, visible boolean, "
    "visibleold boolean, downloadcontent boolean, groupmode bigint, groupmodeforce bigint, "
    "defaultgroupingid bigint, lang string, calendartype string, theme string, "
    "timecreated bigint, timemodified bigint, requested boolean, enablecompletion boolean, "
    "completionnotify boolean, cacherev bigint, originalcourseid bigint, "
    "showactivitydates boolean, showcompletionconditions boolean, pdfexportfont string")

RAW_CATEGORY = (
    "id bigint, name string, idnumber string, description string, descriptionformat bigint, "
    "parent bigint, sortorder bigint, coursecount bigint, visible boolean, visibleold boolean, "
    "timemodified bigint, depth bigint, path string, theme string")

RAW_ENROL = (
    "id bigint, enrol string, status bigint, courseid bigint, sortorder bigint, name string, "
    "enrolperiod bigint, enrolstartdate bigint, enrolenddate bigint, expirynotify boolean, "
    "expirythreshold bigint, notifyall boolean, password string, cost string, currency string, "
    "roleid bigint, customint1 bigint, customint2 bigint, customint3 bigint, customint4 bigint, "
    "customint5 bigint, customint6 bigint, customint7 bigint, customint8 bigint, "
    "customchar1 string, customchar2 string, customchar3 string, customdec1 double, "
    "customdec2 double, customtext1 string, customtext2 string, customtext3 string, "
    "customtext4 string, timecreated bigint, timemodified bigint")

RAW_DISCUSSION = (
    "id bigint, course bigint, forum bigint, name string, firstpost bigint, userid bigint, "
    "groupid bigint, assessed boolean, timemodified bigint, usermodified bigint, "
    "timestart bigint, timeend bigint, pinned boolean, timelocked bigint")

CREDENTIAL_COLUMNS = {
    "lms_users": ("password", "secret"),
    "enrol_methods": ("password",),
}
